SELECT * FROM gtech_ozone
WHERE datetime BETWEEN DATE '2021-06-30' AND DATE '2022-06-30'
  AND sensor_id IN (SELECT sensor_id FROM areas WHERE sensor_id IS NOT NULL)
