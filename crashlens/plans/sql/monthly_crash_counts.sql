SELECT area_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS crashes,
       coalesce(sum(fatals), 0) AS fatals, coalesce(sum(vehicles), 0) AS vehicles
FROM dated_crashes
GROUP BY area_id, date_trunc('month', date)
