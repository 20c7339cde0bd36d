SELECT a.area_id, CAST(g.d AS DATE) AS date
FROM areas a, generate_series(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY) g(d)
WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.area_id = a.area_id AND w.date = CAST(g.d AS DATE))
