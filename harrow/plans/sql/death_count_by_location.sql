-- Highest cumulative death count per non-aggregate location.
SELECT location, max(total_deaths) AS total_death_count
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location
ORDER BY total_death_count DESC NULLS LAST
