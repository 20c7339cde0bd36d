SELECT area_id, CAST(year(date) AS INTEGER) AS year, precipitation_buckets,
       count(state_case) AS crash_count, count(*) AS total_days,
       count(state_case) / count(*) AS crash_freq, avg(fatals) AS avg_fatals,
       avg(vehicles) AS avg_vehicles_involved
FROM precip_banded
GROUP BY area_id, year(date), precipitation_buckets
