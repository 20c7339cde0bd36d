SELECT 'case_specifics' AS table_name, 'orphan' AS kind, state_case AS key_value, count(*) AS row_count
FROM case_specifics cs
WHERE state_case IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crashes c WHERE c.state_case = cs.state_case)
GROUP BY state_case
UNION ALL
SELECT 'crashes', 'duplicate', state_case, count(*) FROM crashes WHERE state_case IS NOT NULL
GROUP BY state_case HAVING count(*) > 1
UNION ALL
SELECT 'crashes', 'null_key', NULL, count(*) FROM crashes WHERE state_case IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'case_specifics', 'duplicate', state_case, count(*) FROM case_specifics WHERE state_case IS NOT NULL
GROUP BY state_case HAVING count(*) > 1
UNION ALL
SELECT 'case_specifics', 'null_key', NULL, count(*) FROM case_specifics WHERE state_case IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'weather', 'duplicate', CAST(area_id AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d'), count(*)
FROM weather WHERE area_id IS NOT NULL AND date IS NOT NULL GROUP BY area_id, date HAVING count(*) > 1
UNION ALL
SELECT 'weather', 'null_key', NULL, count(*) FROM weather WHERE area_id IS NULL OR date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'gtech_ozone', 'duplicate', CAST(sensor_id AS VARCHAR) || '|' || strftime(datetime, '%Y-%m-%d'), count(*)
FROM gtech_ozone WHERE sensor_id IS NOT NULL AND datetime IS NOT NULL GROUP BY sensor_id, datetime HAVING count(*) > 1
UNION ALL
SELECT 'gtech_ozone', 'null_key', NULL, count(*) FROM gtech_ozone WHERE sensor_id IS NULL OR datetime IS NULL HAVING count(*) > 0
