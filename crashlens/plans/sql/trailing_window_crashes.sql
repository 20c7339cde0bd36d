SELECT * FROM crashes WHERE year BETWEEN 2021 AND 2024
