runs(run, cut) AS (
    VALUES (1, TIMESTAMPTZ '2024-07-01 00:00:00+00'), (2, TIMESTAMPTZ '2025-01-01 00:00:00+00'), (3, TIMESTAMPTZ '9999-01-01 00:00:00+00')
),
-- Every table as it stands after each run: key, and the other columns as one value.
weather_after AS (
    SELECT run, 'weather' AS table_name, row(area_id, date)::VARCHAR AS key,
           row(latitude, longitude, temp_max_F, temp_min_F, precip_sum, rain_sum, snowfall_sum)::VARCHAR AS value
    FROM weather_flat f JOIN runs r ON f.fetched_at < r.cut WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, area_id, date ORDER BY fetched_at DESC, response_id DESC) = 1
),
crash_versions AS (
    SELECT run, f.* FROM crash_flat f JOIN runs r ON f.fetched_at < r.cut WHERE state_case IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, state_case, year ORDER BY fetched_at DESC, response_id DESC) = 1
),
crashes_after AS (
    SELECT run, 'crashes' AS table_name, row(state_case, year)::VARCHAR AS key,
           row(state_code, county_code, city, county, fatals, latitude, longitude, state, vehicles, road_occurred)::VARCHAR AS value
    FROM crash_versions
),
ozone_after AS (
    SELECT run, 'gtech_ozone' AS table_name, row(sensor_id, datetime)::VARCHAR AS key,
           row(mean_values, minimum_value, maximum_value, name, units)::VARCHAR AS value
    FROM ozone_flat f JOIN runs r ON f.fetched_at < r.cut WHERE datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, sensor_id, datetime ORDER BY fetched_at DESC, response_id DESC) = 1
),
after_run AS (SELECT * FROM weather_after UNION ALL SELECT * FROM crashes_after UNION ALL SELECT * FROM ozone_after),
-- Case dates: each run adds the released ones of listed crashes that no earlier row names.
first_years AS (SELECT run, state_case, min(year) AS year FROM crash_versions GROUP BY run, state_case),
released AS (
    SELECT f.run, f.state_case FROM first_years f JOIN runs r ON r.run = f.run
    WHERE EXISTS (SELECT 1 FROM detail_dates d WHERE d.state_case = f.state_case AND d.case_year = f.year AND d.fetched_at < r.cut)
      AND NOT EXISTS (SELECT 1 FROM case_cache k WHERE k.state_case = f.state_case)
),
added AS (SELECT state_case, min(run) AS run FROM released GROUP BY state_case)
SELECT r.run, t.table_name,
       (SELECT count(*) FROM after_run a WHERE a.run = r.run AND a.table_name = t.table_name AND NOT EXISTS (
            SELECT 1 FROM after_run b WHERE b.run = r.run - 1 AND b.table_name = a.table_name AND b.key = a.key)) AS inserted,
       (SELECT count(*) FROM after_run a JOIN after_run b ON b.run = a.run - 1 AND b.table_name = a.table_name AND b.key = a.key
        WHERE a.run = r.run AND a.table_name = t.table_name AND a.value <> b.value) AS updated,
       (SELECT count(*) FROM after_run a WHERE a.run = r.run AND a.table_name = t.table_name) AS row_count
FROM runs r CROSS JOIN (VALUES ('weather'), ('crashes'), ('gtech_ozone')) t(table_name)
UNION ALL
SELECT r.run, 'case_specifics', (SELECT count(*) FROM added a WHERE a.run = r.run), 0,
       (SELECT count(*) FROM case_cache) + (SELECT count(*) FROM added a WHERE a.run <= r.run)
FROM runs r
