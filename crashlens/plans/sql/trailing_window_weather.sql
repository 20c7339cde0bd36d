SELECT * FROM weather WHERE date BETWEEN DATE '2021-06-30' AND DATE '2022-06-30'
