SELECT * FROM gtech_ozone
