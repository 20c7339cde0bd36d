SELECT a.area_id, a.sensor_id, CAST(g.d AS DATE) AS date
FROM areas a, generate_series(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY) g(d)
WHERE a.sensor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM gtech_ozone o WHERE o.sensor_id = a.sensor_id AND o.datetime = CAST(g.d AS DATE))
