dist AS (
    SELECT a.area_id, s.sensor_id,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(s.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(s.latitude))
                 * pow(sin(radians(s.longitude - a.longitude) / 2), 2)))) AS d,
           s.parameter
    FROM areas a CROSS JOIN air_sensors s
),
best AS (
    SELECT area_id, sensor_id, d FROM dist WHERE parameter = 'o3'
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY d, sensor_id) = 1
)
SELECT a.area_id, a.sensor_id AS configured_sensor_id, c.d AS configured_km,
       b.sensor_id AS nearest_sensor_id, b.d AS nearest_km,
       a.sensor_id IS DISTINCT FROM b.sensor_id AS differs
FROM areas a
LEFT JOIN dist c ON c.area_id = a.area_id AND c.sensor_id = a.sensor_id
LEFT JOIN best b ON b.area_id = a.area_id
