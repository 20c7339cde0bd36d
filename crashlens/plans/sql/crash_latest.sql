SELECT * FROM crashes
