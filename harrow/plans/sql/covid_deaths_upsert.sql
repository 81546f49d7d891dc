-- The latest published version of each (location, day) of the case feed.
SELECT * FROM covid_deaths
QUALIFY row_number() OVER (PARTITION BY location, report_date ORDER BY reported_at DESC) = 1
