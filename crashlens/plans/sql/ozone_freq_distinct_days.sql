SELECT ozone_buckets, count(state_case) AS crash_count,
       count(DISTINCT (area_id, datetime)) AS distinct_days,
       count(state_case) / count(DISTINCT (area_id, datetime)) AS crashes_per_day
FROM ozone_banded
GROUP BY ozone_buckets
