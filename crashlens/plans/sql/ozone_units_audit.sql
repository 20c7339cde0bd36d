SELECT o.sensor_id, o.name, o.units, count(*) AS n_days, min(o.datetime) AS first_day, max(o.datetime) AS last_day,
       o.sensor_id IN (SELECT sensor_id FROM areas WHERE sensor_id IS NOT NULL) AS area_sensor
FROM gtech_ozone o
GROUP BY o.sensor_id, o.name, o.units
