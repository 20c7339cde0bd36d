SELECT * FROM weather_by_day
