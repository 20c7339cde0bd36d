SELECT d.area_id, d.state_case, d.date, d.fatals, d.vehicles, w.precip_sum, w.temp_max_F, o.mean_ozone_ppm
FROM dated_crashes d
LEFT JOIN weather w ON w.area_id = d.area_id AND w.date = d.date
LEFT JOIN area_ozone o ON o.area_id = d.area_id AND o.datetime = d.date
