-- Deaths as a percentage of cases for locations containing 'states' in any case.
SELECT location, report_date, total_cases, total_deaths,
       total_deaths / NULLIF(total_cases, 0) * 100 AS death_percentage
FROM covid_deaths WHERE location ILIKE '%states%'
ORDER BY location, report_date
