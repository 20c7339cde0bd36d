SELECT state_code, county_code, year, count(*) AS crashes, coalesce(sum(fatals), 0) AS fatals,
       coalesce(sum(vehicles), 0) AS vehicles
FROM crashes GROUP BY state_code, county_code, year
