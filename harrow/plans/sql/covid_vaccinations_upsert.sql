-- The latest published version of each (location, day) of the vaccination feed.
SELECT * FROM covid_vaccinations
QUALIFY row_number() OVER (PARTITION BY location, report_date ORDER BY reported_at DESC) = 1
