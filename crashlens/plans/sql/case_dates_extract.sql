SELECT * FROM detail_dates
