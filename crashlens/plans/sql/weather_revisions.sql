SELECT area_id, date, count(DISTINCT (temp_max_F, temp_min_F, precip_sum, rain_sum, snowfall_sum)) AS n_versions,
       count(DISTINCT response_id) AS n_fetches
FROM weather_flat WHERE date IS NOT NULL
GROUP BY area_id, date
HAVING count(DISTINCT (temp_max_F, temp_min_F, precip_sum, rain_sum, snowfall_sum)) >= 2
