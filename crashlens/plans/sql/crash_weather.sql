SELECT d.area_id, d.state_case, w.date, d.city, d.county, d.state, d.fatals, d.road_occurred, d.vehicles,
       w.temp_max_F, w.temp_min_F, w.precip_sum, w.rain_sum, w.snowfall_sum
FROM dated_crashes d JOIN weather w ON w.area_id = d.area_id AND w.date = d.date
