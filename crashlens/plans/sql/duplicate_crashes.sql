placed AS (
    SELECT DISTINCT c.state_case, c.year, c.latitude, c.longitude, c.fatals, c.vehicles, TRY_CAST(s.year || '-' || s.month || '-' || s.day AS DATE) AS date
    FROM crashes c JOIN case_specifics s ON s.state_case = c.state_case AND s.year = c.year
    WHERE c.latitude BETWEEN -90 AND 90 AND c.longitude BETWEEN -180 AND 180
      AND regexp_full_match(s.year || '-' || s.month || '-' || s.day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
pairs AS (
    SELECT a.state_case, b.state_case AS other_state_case, a.date,
           2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM placed a JOIN placed b ON a.date = b.date AND a.fatals = b.fatals AND a.vehicles = b.vehicles AND a.state_case < b.state_case
)
SELECT * FROM pairs WHERE distance_km <= 0.5
