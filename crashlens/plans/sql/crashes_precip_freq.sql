SELECT precipitation_buckets, count(state_case) AS crash_count, count(*) AS total_days,
       count(state_case) / count(*) AS crash_freq, avg(fatals) AS avg_fatals,
       avg(vehicles) AS avg_vehicles_involved
FROM precip_banded
GROUP BY precipitation_buckets
ORDER BY crash_freq DESC, precipitation_buckets ASC NULLS LAST
