SELECT sensor_id, datetime, mean_values,
    CASE
        WHEN mean_values < 0.02 THEN '<0.02'
        WHEN mean_values >= 0.02 AND mean_values < 0.04 THEN '0.1-0.04'
        WHEN mean_values >= 0.04 THEN '>0.04'
    END AS ozone_buckets
FROM gtech_ozone
