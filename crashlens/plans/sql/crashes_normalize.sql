SELECT * FROM crash_flat
