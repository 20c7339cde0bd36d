cases AS (
    SELECT c.area_id, d.scene, w.precip_sum,
        CASE
            WHEN precip_sum = 0 THEN '0mm'
            WHEN precip_sum > 0 AND precip_sum < 2.5 THEN '0mm-2.5mm'
            WHEN precip_sum >= 2.5 AND precip_sum < 10 THEN '2.5mm-10mm'
            WHEN precip_sum >= 10 AND precip_sum < 20 THEN '10mm-20mm'
            WHEN precip_sum >= 20 THEN '>20mm'
        END AS precipitation_buckets
    FROM (
        SELECT p.*, k.j->'$.Results[0][0].CrashResultSet' AS scene
        FROM detail_dates p JOIN (SELECT DISTINCT response_id, j FROM detail_checked) k USING (response_id)
        QUALIFY row_number() OVER (PARTITION BY p.state_case, p.case_year ORDER BY p.fetched_at DESC, response_id DESC) = 1
    ) d
    JOIN crashes c ON c.state_case = d.state_case AND c.year = d.case_year
    JOIN weather w ON w.area_id = c.area_id AND strftime(w.date, '%Y-%m-%d') = d.year || '-' || d.month || '-' || d.day
),
vehicles AS (SELECT precipitation_buckets, unnest(json_transform(scene->'$.Vehicles', '["JSON"]')) AS v FROM cases),
persons AS (SELECT precipitation_buckets, unnest(json_transform(v->'$.Persons', '["JSON"]')) AS p FROM vehicles),
counted AS (
    SELECT precipitation_buckets, p->>'$.INJ_SEVNAME' AS injury_severity, count(*) AS persons
    FROM persons GROUP BY ALL
)
SELECT *, persons / sum(persons) OVER (PARTITION BY precipitation_buckets) AS share FROM counted
