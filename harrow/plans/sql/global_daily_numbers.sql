-- Worldwide daily new cases, new deaths and death percentage.
SELECT report_date, SUM(new_cases) AS total_cases, SUM(new_deaths) AS total_deaths,
       CASE WHEN SUM(new_cases) IS NULL THEN NULL
            WHEN SUM(new_cases) = 0 THEN 0.0
            ELSE SUM(new_deaths) / SUM(new_cases) * 100 END AS death_percentage
FROM covid_deaths WHERE continent IS NOT NULL
GROUP BY report_date ORDER BY report_date
