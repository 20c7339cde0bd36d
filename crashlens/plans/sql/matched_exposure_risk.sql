daily AS (
    SELECT area_id, date, precip_sum, mean_ozone_ppm, coalesce(crashes, 0) AS crashes
    FROM weather FULL JOIN (SELECT area_id, datetime AS date, mean_ozone_ppm FROM area_ozone) USING (area_id, date)
    LEFT JOIN daily_counts USING (area_id, date)
),
days AS (
    SELECT 'wet' AS exposure, area_id, date, crashes, precip_sum > 0 AS exposed FROM daily WHERE precip_sum >= 0
    UNION ALL
    SELECT 'ozone', area_id, date, crashes, mean_ozone_ppm >= 0.04 FROM daily WHERE mean_ozone_ppm IS NOT NULL
),
strata AS (
    SELECT exposure, count(*) AS n, count(*) FILTER (exposed) AS n1, count(*) FILTER (NOT exposed) AS n0,
           coalesce(sum(crashes) FILTER (exposed), 0) AS a, coalesce(sum(crashes) FILTER (NOT exposed), 0) AS b
    FROM days GROUP BY exposure, area_id, year(date), month(date), dayofweek(date)
),
sums AS (
    SELECT exposure, coalesce(sum(n1), 0) AS n1, coalesce(sum(a), 0) AS a, coalesce(sum(n0), 0) AS n0,
           coalesce(sum(b), 0) AS b, sum(a * n0 / n) AS s1, sum(b * n1 / n) AS s0, sum((a + b) * n1 * n0 / (n * n)) AS v
    FROM (VALUES ('wet'), ('ozone')) e(exposure) LEFT JOIN strata USING (exposure) GROUP BY exposure
),
ratios AS (SELECT *, CASE WHEN s1 > 0 AND s0 > 0 THEN s1 / s0 END AS ratio FROM sums)
SELECT exposure, n1 AS exposed_days, a AS exposed_crashes, n0 AS other_days, b AS other_crashes, ratio AS rate_ratio,
       CASE WHEN ratio > 0 THEN ratio * exp(-1.96 * sqrt(v / (s1 * s0))) END AS ci_low,
       CASE WHEN ratio > 0 THEN ratio * exp(1.96 * sqrt(v / (s1 * s0))) END AS ci_high
FROM ratios
