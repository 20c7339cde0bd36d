days AS (SELECT unnest(range(DATE '2019-01-01', DATE '2024-01-01', INTERVAL 1 DAY))::DATE AS day),
missing_days AS (
    SELECT a.area_id, a.latitude, a.longitude, d.day FROM areas a CROSS JOIN days d
    WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.area_id = a.area_id AND w.date = d.day)
),
counties AS (SELECT DISTINCT state_code, county_code FROM areas),
missing_years AS (
    SELECT c.*, y.year FROM counties c CROSS JOIN (SELECT unnest(range(2019, 2024))::INTEGER AS year) y
    WHERE NOT EXISTS (
        SELECT 1 FROM crash_payloads p JOIN crash_once o ON o.response_id = p.response_id
        WHERE p.state_code = c.state_code AND p.county_code = c.county_code AND y.year BETWEEN p.from_year AND p.to_year)
),
last_pages AS (
    SELECT s.sensor_id, coalesce((SELECT max(page) FROM sensor_once o WHERE o.sensor_id = s.sensor_id
                                  AND json_array_length(o.j->'$.results') > 0), 0) AS page
    FROM (SELECT DISTINCT sensor_id FROM areas WHERE sensor_id IS NOT NULL) s
),
wanted_pages AS (SELECT sensor_id, unnest(range(1, page + 2))::INTEGER AS page FROM last_pages)
-- A run starts at a missing day (or year) whose predecessor is not missing, and ends at the first such end after it.
SELECT 'weather' AS source, s.area_id, s.latitude, s.longitude, s.day AS start_date,
       (SELECT min(e.day) FROM missing_days e WHERE e.area_id = s.area_id AND e.day >= s.day
        AND NOT EXISTS (SELECT 1 FROM missing_days n WHERE n.area_id = e.area_id AND n.day = e.day + 1)) AS end_date,
       NULL::INTEGER AS state_code, NULL::INTEGER AS county_code, NULL::INTEGER AS from_year, NULL::INTEGER AS to_year,
       NULL::BIGINT AS sensor_id, NULL::INTEGER AS page
FROM missing_days s
WHERE NOT EXISTS (SELECT 1 FROM missing_days b WHERE b.area_id = s.area_id AND b.day = s.day - 1)
UNION ALL
SELECT 'crash', NULL, NULL, NULL, NULL, NULL, s.state_code, s.county_code, s.year,
       (SELECT min(e.year) FROM missing_years e WHERE e.state_code = s.state_code AND e.county_code = s.county_code AND e.year >= s.year
        AND NOT EXISTS (SELECT 1 FROM missing_years n WHERE n.state_code = e.state_code AND n.county_code = e.county_code AND n.year = e.year + 1)),
       NULL, NULL
FROM missing_years s
WHERE NOT EXISTS (SELECT 1 FROM missing_years b WHERE b.state_code = s.state_code AND b.county_code = s.county_code AND b.year = s.year - 1)
UNION ALL
SELECT 'sensor', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, sensor_id, page
FROM wanted_pages w
WHERE NOT EXISTS (SELECT 1 FROM sensor_once o WHERE o.sensor_id = w.sensor_id AND o.page = w.page)
