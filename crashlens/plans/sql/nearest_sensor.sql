pairs AS (
    SELECT a.area_id, s.sensor_id,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(s.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(s.latitude))
                 * pow(sin(radians(s.longitude - a.longitude) / 2), 2)))) AS d
    FROM areas a CROSS JOIN air_sensors s
    WHERE s.parameter = 'o3'
),
best AS (
    SELECT area_id, sensor_id, d FROM pairs
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY d, sensor_id) = 1
)
SELECT a.area_id, b.sensor_id, b.d AS distance_km
FROM areas a LEFT JOIN best b ON b.area_id = a.area_id
