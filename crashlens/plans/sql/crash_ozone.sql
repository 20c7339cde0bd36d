SELECT d.area_id, d.state_case, o.datetime, d.city, d.county, d.state, d.fatals, d.road_occurred, d.vehicles,
       o.mean_ozone_ppm, o.min_ozone_ppm, o.max_ozone_ppm
FROM dated_crashes d JOIN area_ozone o ON o.area_id = d.area_id AND o.datetime = d.date
