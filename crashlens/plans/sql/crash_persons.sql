answers AS (
    SELECT d.state_case, d.case_year, try_cast(d.year || '-' || d.month || '-' || d.day AS DATE) AS date,
           k.j->'$.Results[0][0].CrashResultSet' AS scene
    FROM detail_dates d JOIN (SELECT DISTINCT response_id, j FROM detail_checked) k USING (response_id)
    QUALIFY row_number() OVER (PARTITION BY d.state_case, d.case_year ORDER BY d.fetched_at DESC, response_id DESC) = 1
),
vehicles AS (SELECT *, unnest(json_transform(scene->'$.Vehicles', '["JSON"]')) AS v FROM answers),
listed AS (
    SELECT *, [x FOR x IN json_transform(v->'$.Persons', '["JSON"]') IF x IS NOT NULL AND json_type(x) <> 'NULL'] AS found
    FROM vehicles WHERE v IS NOT NULL AND json_type(v) <> 'NULL'
),
persons AS (SELECT *, unnest(CASE WHEN len(found) > 0 THEN found ELSE [NULL] END) AS p FROM listed)
SELECT state_case, case_year, date, try_cast(scene->>'$.HOUR' AS INTEGER) AS hour,
       try_cast(v->>'$.VEH_NO' AS INTEGER) AS vehicle_no, v->>'$.MAKENAME' AS make, try_cast(v->>'$.MOD_YEAR' AS INTEGER) AS model_year,
       try_cast(p->>'$.PER_NO' AS INTEGER) AS person_no, try_cast(p->>'$.AGE' AS INTEGER) AS age, p->>'$.SEX' AS sex,
       p->>'$.INJ_SEVNAME' AS injury_severity, p->>'$.SEAT_POSNAME' AS seat
FROM persons
