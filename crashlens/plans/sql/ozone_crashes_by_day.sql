SELECT * FROM ozone_by_day
