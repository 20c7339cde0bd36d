SELECT state_case, year, month, day FROM case_specifics
WHERE state_case IS NOT NULL AND NOT coalesce(
    year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND regexp_full_match(month, '[0-9]{2}') AND regexp_full_match(day, '[0-9]{2}')
    AND regexp_full_match(CAST(year AS VARCHAR) || '-' || month || '-' || day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(CAST(year AS VARCHAR) || '-' || month || '-' || day AS DATE) IS NOT NULL, false)
