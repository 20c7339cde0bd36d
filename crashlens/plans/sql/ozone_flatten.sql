SELECT * FROM ozone_flat
