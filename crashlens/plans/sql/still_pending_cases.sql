SELECT state_case, arg_min(year, year) AS year, arg_min(state_code, year) AS state_code
FROM crashes c
WHERE NOT EXISTS (SELECT 1 FROM case_specifics k WHERE k.state_case = c.state_case)
GROUP BY state_case
