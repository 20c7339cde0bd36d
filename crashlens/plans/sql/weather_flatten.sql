SELECT response_id, area_id, fetched_at, date, latitude, longitude, temp_max_F, temp_min_F,
       precip_sum, rain_sum, snowfall_sum
FROM weather_flat
