SELECT * FROM case_specifics
