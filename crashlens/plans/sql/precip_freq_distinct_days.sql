SELECT precipitation_buckets, count(state_case) AS crash_count,
       count(DISTINCT (area_id, date)) AS distinct_days,
       count(state_case) / count(DISTINCT (area_id, date)) AS crashes_per_day
FROM precip_banded
GROUP BY precipitation_buckets
