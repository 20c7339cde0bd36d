dry_runs AS (
    SELECT area_id, max(date) AS last_day, count(*) AS n
    FROM (SELECT area_id, date, date - CAST(row_number() OVER (PARTITION BY area_id ORDER BY date) AS INTEGER) AS run
          FROM weather WHERE precip_sum = 0)
    GROUP BY area_id, run
),
wet AS (
    SELECT w.area_id, w.date, coalesce(r.n, 0) AS n
    FROM weather w LEFT JOIN dry_runs r ON r.area_id = w.area_id AND r.last_day = w.date - 1
    WHERE w.precip_sum > 0
),
spells AS (
    SELECT wet.area_id, wet.date, CASE WHEN b.precip_sum > 0 THEN CAST(wet.n AS INTEGER) END AS dry_days
    FROM wet LEFT JOIN weather b ON b.area_id = wet.area_id AND b.date = wet.date - CAST(wet.n + 1 AS INTEGER)
)
SELECT dry_days, count(*) AS wet_days, coalesce(sum(crashes), 0) AS crashes, coalesce(sum(fatals), 0) AS fatals,
       coalesce(sum(crashes), 0) / count(*) AS crashes_per_day
FROM spells LEFT JOIN daily_counts USING (area_id, date)
GROUP BY dry_days
