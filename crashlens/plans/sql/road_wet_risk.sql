roads AS (
    SELECT d.area_id, trim(regexp_replace(lower(d.road_occurred), ' +', ' ', 'g'), ' ') AS road, w.precip_sum
    FROM dated_crashes d JOIN weather w ON w.area_id = d.area_id AND w.date = d.date
    WHERE w.precip_sum >= 0
),
days AS (
    SELECT area_id, count(*) FILTER (precip_sum > 0) AS wet_days, count(*) FILTER (precip_sum = 0) AS dry_days
    FROM weather GROUP BY area_id
),
counted AS (
    SELECT area_id, road, count(*) FILTER (precip_sum > 0) AS wet_crashes, count(*) FILTER (precip_sum = 0) AS dry_crashes
    FROM roads WHERE road <> '' GROUP BY area_id, road
)
SELECT area_id, road, wet_crashes, dry_crashes, wet_days, dry_days,
       CASE WHEN wet_days > 0 AND dry_days > 0 AND dry_crashes > 0
            THEN (wet_crashes / wet_days) / (dry_crashes / dry_days) END AS wet_rate_ratio
FROM counted JOIN days USING (area_id)
