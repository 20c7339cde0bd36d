SELECT sensor_id, datetime, mean_values, minimum_value, maximum_value, name, units
FROM gtech_ozone
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY datetime) BETWEEN 1001 AND 2000
