SELECT state_case, list_sort(list_distinct(list(year))) AS years, count(DISTINCT year) AS n_years
FROM crashes WHERE year IS NOT NULL
GROUP BY state_case HAVING count(DISTINCT year) >= 2
