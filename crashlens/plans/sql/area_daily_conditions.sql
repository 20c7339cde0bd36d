SELECT coalesce(w.area_id, o.area_id) AS area_id, coalesce(w.date, o.datetime) AS date,
       w.precip_sum, w.temp_max_F, w.temp_min_F, o.mean_ozone_ppm,
       coalesce(c.crashes, 0) AS crashes, coalesce(c.fatals, 0) AS fatals
FROM weather w
FULL OUTER JOIN area_ozone o ON o.area_id = w.area_id AND o.datetime = w.date
LEFT JOIN daily_counts c ON c.area_id = coalesce(w.area_id, o.area_id) AND c.date = coalesce(w.date, o.datetime)
