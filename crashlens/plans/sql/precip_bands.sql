SELECT area_id, date, precip_sum,
    CASE
        WHEN precip_sum = 0 THEN '0mm'
        WHEN precip_sum > 0 AND precip_sum < 2.5 THEN '0mm-2.5mm'
        WHEN precip_sum >= 2.5 AND precip_sum < 10 THEN '2.5mm-10mm'
        WHEN precip_sum >= 10 AND precip_sum < 20 THEN '10mm-20mm'
        WHEN precip_sum >= 20 THEN '>20mm'
    END AS precipitation_buckets
FROM weather
