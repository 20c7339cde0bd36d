-- Shared definitions, in DuckDB SQL, of the validated responses, the flattened rows
-- and the four stored tables, stated directly from the rules the Spark jobs follow.
-- Each query file is appended after these definitions.
weather_resp AS (
    SELECT response_id, area_id, fetched_at, status,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM weather_payloads
),
weather_checked AS (
    SELECT *,
        CASE
            WHEN status IS NULL OR status <> 200 THEN 'http status ' || coalesce(CAST(status AS VARCHAR), 'missing')
            WHEN j IS NULL THEN 'body is not one JSON object'
            WHEN json_exists(j, '$.error') THEN 'service error'
            WHEN coalesce(json_type(j->'$.daily'), 'NULL') <> 'OBJECT' THEN 'no daily member'
            WHEN coalesce(json_type(j->'$.daily.time'), '') <> 'ARRAY'
              OR coalesce(json_type(j->'$.daily.temperature_2m_max'), '') <> 'ARRAY'
              OR coalesce(json_type(j->'$.daily.temperature_2m_min'), '') <> 'ARRAY'
              OR coalesce(json_type(j->'$.daily.precipitation_sum'), '') <> 'ARRAY'
              OR coalesce(json_type(j->'$.daily.rain_sum'), '') <> 'ARRAY'
              OR coalesce(json_type(j->'$.daily.snowfall_sum'), '') <> 'ARRAY' THEN 'a daily array is missing'
            WHEN json_array_length(j->'$.daily.temperature_2m_max') <> json_array_length(j->'$.daily.time')
              OR json_array_length(j->'$.daily.temperature_2m_min') <> json_array_length(j->'$.daily.time')
              OR json_array_length(j->'$.daily.precipitation_sum') <> json_array_length(j->'$.daily.time')
              OR json_array_length(j->'$.daily.rain_sum') <> json_array_length(j->'$.daily.time')
              OR json_array_length(j->'$.daily.snowfall_sum') <> json_array_length(j->'$.daily.time')
              THEN 'daily arrays differ in length'
        END AS reason
    FROM weather_resp
),
weather_once AS (
    SELECT * FROM weather_checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY response_id) = 1
),
weather_cells AS (
    SELECT response_id, area_id, fetched_at,
           j->>'$.latitude' AS lat_t, j->>'$.longitude' AS lon_t,
           unnest(json_transform(j->'$.daily.time', '["VARCHAR"]')) AS t,
           unnest(json_transform(j->'$.daily.temperature_2m_max', '["VARCHAR"]')) AS x1,
           unnest(json_transform(j->'$.daily.temperature_2m_min', '["VARCHAR"]')) AS x2,
           unnest(json_transform(j->'$.daily.precipitation_sum', '["VARCHAR"]')) AS x3,
           unnest(json_transform(j->'$.daily.rain_sum', '["VARCHAR"]')) AS x4,
           unnest(json_transform(j->'$.daily.snowfall_sum', '["VARCHAR"]')) AS x5
    FROM weather_once
),
weather_flat AS (
    SELECT response_id, area_id, fetched_at,
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t AS DATE) END AS date,
           CASE WHEN isnan(TRY_CAST(lat_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(lat_t AS DOUBLE) END AS latitude,
           CASE WHEN isnan(TRY_CAST(lon_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(lon_t AS DOUBLE) END AS longitude,
           CASE WHEN isnan(TRY_CAST(x1 AS DOUBLE)) THEN NULL ELSE TRY_CAST(x1 AS DOUBLE) END AS temp_max_F,
           CASE WHEN isnan(TRY_CAST(x2 AS DOUBLE)) THEN NULL ELSE TRY_CAST(x2 AS DOUBLE) END AS temp_min_F,
           CASE WHEN isnan(TRY_CAST(x3 AS DOUBLE)) THEN NULL ELSE TRY_CAST(x3 AS DOUBLE) END AS precip_sum,
           CASE WHEN isnan(TRY_CAST(x4 AS DOUBLE)) THEN NULL ELSE TRY_CAST(x4 AS DOUBLE) END AS rain_sum,
           CASE WHEN isnan(TRY_CAST(x5 AS DOUBLE)) THEN NULL ELSE TRY_CAST(x5 AS DOUBLE) END AS snowfall_sum
    FROM weather_cells
),
weather AS (
    SELECT area_id, date, latitude, longitude, temp_max_F, temp_min_F, precip_sum, rain_sum, snowfall_sum
    FROM weather_flat WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, date ORDER BY fetched_at DESC, response_id DESC) = 1
),
crash_resp AS (
    SELECT response_id, state_code, county_code, fetched_at, status,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM crash_payloads
),
crash_checked AS (
    SELECT *,
        CASE
            WHEN status IS NULL OR status <> 200 THEN 'http status ' || coalesce(CAST(status AS VARCHAR), 'missing')
            WHEN j IS NULL THEN 'body is not one JSON object'
            WHEN coalesce(json_type(j->'$.Results'), '') <> 'ARRAY' THEN 'no Results array'
        END AS reason
    FROM crash_resp
),
crash_once AS (
    SELECT * FROM crash_checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY response_id) = 1
),
crash_records AS (
    SELECT response_id, state_code, county_code, fetched_at,
           unnest(json_transform(j->'$.Results[0]', '["JSON"]')) AS r
    FROM crash_once
    WHERE json_type(j->'$.Results[0]') = 'ARRAY'
),
crash_flat AS (
    SELECT response_id, state_code, county_code, fetched_at,
           CASE WHEN regexp_full_match(trim(r->>'$.ST_CASE'), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(r->>'$.ST_CASE') AS BIGINT)::VARCHAR END AS state_case,
           r->>'$.CITYNAME' AS city,
           r->>'$.COUNTYNAME' AS county,
           CASE WHEN regexp_full_match(trim(r->>'$.CaseYear'), '[+-]?[0-9]+') THEN TRY_CAST(trim(r->>'$.CaseYear') AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(trim(r->>'$.FATALS'), '[+-]?[0-9]+') THEN TRY_CAST(trim(r->>'$.FATALS') AS INTEGER) END AS fatals,
           CASE WHEN isnan(TRY_CAST(r->>'$.LATITUDE' AS DOUBLE)) THEN NULL ELSE TRY_CAST(r->>'$.LATITUDE' AS DOUBLE) END AS latitude,
           CASE WHEN isnan(TRY_CAST(r->>'$.LONGITUD' AS DOUBLE)) THEN NULL ELSE TRY_CAST(r->>'$.LONGITUD' AS DOUBLE) END AS longitude,
           r->>'$.STATENAME' AS state,
           CASE WHEN regexp_full_match(trim(r->>'$.TOTALVEHICLES'), '[+-]?[0-9]+') THEN TRY_CAST(trim(r->>'$.TOTALVEHICLES') AS INTEGER) END AS vehicles,
           r->>'$.TWAY_ID' AS road_occurred
    FROM crash_records
),
county_area AS (
    SELECT state_code, county_code, min(area_id) AS area_id FROM areas GROUP BY state_code, county_code
),
crashes AS (
    SELECT l.state_case, l.year, a.area_id, l.state_code, l.county_code, l.city, l.county, l.fatals,
           l.latitude, l.longitude, l.state, l.vehicles, l.road_occurred
    FROM (
        SELECT * FROM crash_flat WHERE state_case IS NOT NULL AND year IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY state_case, year ORDER BY fetched_at DESC, response_id DESC) = 1
    ) l
    LEFT JOIN county_area a ON a.state_code = l.state_code AND a.county_code = l.county_code
),
detail_resp AS (
    SELECT response_id, state_case, case_year, fetched_at, status,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM detail_payloads
),
detail_checked AS (
    SELECT *,
        CASE
            WHEN status IS NULL OR status <> 200 THEN 'http status ' || coalesce(CAST(status AS VARCHAR), 'missing')
            WHEN j IS NULL THEN 'body is not one JSON object'
            WHEN NOT json_exists(j, '$.Count') THEN 'no Count member'
        END AS reason,
        CASE WHEN regexp_full_match(trim(j->>'$.Count'), '[+-]?[0-9]+') THEN TRY_CAST(trim(j->>'$.Count') AS INTEGER) END AS n_count
    FROM detail_resp
),
detail_parts AS (
    SELECT response_id, state_case, case_year, fetched_at,
           j->>'$.Results[0][0].CrashResultSet.YEAR' AS y_t,
           j->>'$.Results[0][0].CrashResultSet.MONTH' AS m_t,
           j->>'$.Results[0][0].CrashResultSet.DAY' AS d_t
    FROM detail_checked
    WHERE reason IS NULL AND n_count = 1
    QUALIFY row_number() OVER (PARTITION BY response_id) = 1
),
detail_dates AS (
    SELECT response_id, state_case, case_year, fetched_at,
           CASE WHEN regexp_full_match(trim(y_t), '[+-]?[0-9]+') THEN TRY_CAST(trim(y_t) AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(trim(m_t), '[+-]?[0-9]+') THEN printf('%02d', TRY_CAST(trim(m_t) AS INTEGER)) END AS month,
           CASE WHEN regexp_full_match(trim(d_t), '[+-]?[0-9]+') THEN printf('%02d', TRY_CAST(trim(d_t) AS INTEGER)) END AS day
    FROM detail_parts
),
pending AS (
    SELECT state_case, arg_min(year, year) AS year, arg_min(state_code, year) AS state_code
    FROM crashes c
    WHERE NOT EXISTS (SELECT 1 FROM case_cache k WHERE k.state_case = c.state_case)
    GROUP BY state_case
),
new_dates AS (
    SELECT d.state_case, d.year, d.month, d.day
    FROM detail_dates d JOIN pending p ON p.state_case = d.state_case AND p.year = d.case_year
    QUALIFY row_number() OVER (PARTITION BY d.state_case ORDER BY d.fetched_at DESC, d.response_id DESC) = 1
),
case_specifics AS (
    SELECT state_case, year, month, day FROM case_cache
    UNION ALL
    SELECT state_case, year, month, day FROM new_dates
),
sensor_resp AS (
    SELECT response_id, sensor_id, page, fetched_at, status,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM sensor_pages
),
sensor_checked AS (
    SELECT *,
        CASE
            WHEN status IS NULL OR status <> 200 THEN 'http status ' || coalesce(CAST(status AS VARCHAR), 'missing')
            WHEN j IS NULL THEN 'body is not one JSON object'
            WHEN coalesce(json_type(j->'$.results'), '') <> 'ARRAY' THEN 'no results array'
        END AS reason
    FROM sensor_resp
),
sensor_once AS (
    SELECT * FROM sensor_checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY response_id) = 1
),
sensor_items AS (
    SELECT response_id, sensor_id, page, fetched_at,
           unnest(json_transform(j->'$.results', '["JSON"]')) AS x
    FROM sensor_once
),
ozone_flat AS (
    SELECT response_id, sensor_id, page, fetched_at,
           CASE WHEN regexp_full_match(substr(x->>'$.period.datetime_from.local', 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(x->>'$.period.datetime_from.local', 1, 10) AS DATE) END AS datetime,
           CASE WHEN isnan(TRY_CAST(x->>'$.value' AS DOUBLE)) THEN NULL ELSE TRY_CAST(x->>'$.value' AS DOUBLE) END AS mean_values,
           CASE WHEN isnan(TRY_CAST(x->>'$.summary.min' AS DOUBLE)) THEN NULL ELSE TRY_CAST(x->>'$.summary.min' AS DOUBLE) END AS minimum_value,
           CASE WHEN isnan(TRY_CAST(x->>'$.summary.max' AS DOUBLE)) THEN NULL ELSE TRY_CAST(x->>'$.summary.max' AS DOUBLE) END AS maximum_value,
           x->>'$.parameter.name' AS name,
           x->>'$.parameter.units' AS units
    FROM sensor_items
),
gtech_ozone AS (
    SELECT sensor_id, datetime, mean_values, minimum_value, maximum_value, name, units
    FROM ozone_flat WHERE datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, datetime ORDER BY fetched_at DESC, response_id DESC) = 1
),
area_ozone AS (
    SELECT a.area_id, o.datetime, o.mean_values AS mean_ozone_ppm, o.minimum_value AS min_ozone_ppm,
           o.maximum_value AS max_ozone_ppm
    FROM gtech_ozone o JOIN areas a ON a.sensor_id = o.sensor_id
),
crash_dates AS (
    SELECT c.area_id, c.state_case, c.city, c.county, c.state, c.fatals, c.road_occurred, c.vehicles,
           CAST(cs.year AS VARCHAR) || '-' || cs.month || '-' || cs.day AS date_text
    FROM crashes c JOIN case_specifics cs ON cs.state_case = c.state_case
    WHERE c.area_id IS NOT NULL
),
dated_crashes AS (
    SELECT area_id, state_case, TRY_CAST(date_text AS DATE) AS date, city, county, state, fatals,
           road_occurred, vehicles
    FROM crash_dates
    WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date_text AS DATE) IS NOT NULL
),
daily_counts AS (
    SELECT area_id, date, count(*) AS crashes, coalesce(sum(fatals), 0) AS fatals,
           coalesce(sum(vehicles), 0) AS vehicles
    FROM dated_crashes GROUP BY area_id, date
),
weather_by_day AS (
    SELECT w.area_id, w.date, w.temp_max_F, w.temp_min_F, w.precip_sum, w.rain_sum, w.snowfall_sum,
           d.state_case, d.city, d.county, d.state, d.fatals, d.road_occurred, d.vehicles
    FROM weather w LEFT JOIN dated_crashes d ON d.area_id = w.area_id AND d.date = w.date
),
ozone_by_day AS (
    SELECT o.area_id, o.datetime, o.mean_ozone_ppm, o.min_ozone_ppm, o.max_ozone_ppm,
           d.state_case, d.city, d.county, d.state, d.fatals, d.road_occurred, d.vehicles
    FROM area_ozone o LEFT JOIN dated_crashes d ON d.area_id = o.area_id AND d.date = o.datetime
),
precip_banded AS (
    SELECT *,
        CASE
            WHEN precip_sum = 0 THEN '0mm'
            WHEN precip_sum > 0 AND precip_sum < 2.5 THEN '0mm-2.5mm'
            WHEN precip_sum >= 2.5 AND precip_sum < 10 THEN '2.5mm-10mm'
            WHEN precip_sum >= 10 AND precip_sum < 20 THEN '10mm-20mm'
            WHEN precip_sum >= 20 THEN '>20mm'
        END AS precipitation_buckets
    FROM weather_by_day
),
ozone_banded AS (
    SELECT *,
        CASE
            WHEN mean_ozone_ppm < 0.02 THEN '<0.02'
            WHEN mean_ozone_ppm >= 0.02 AND mean_ozone_ppm < 0.04 THEN '0.1-0.04'
            WHEN mean_ozone_ppm >= 0.04 THEN '>0.04'
        END AS ozone_buckets
    FROM ozone_by_day
)
