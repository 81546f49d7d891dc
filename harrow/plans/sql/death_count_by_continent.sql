-- Highest cumulative death count reached by any location of each continent.
SELECT continent, max(total_deaths) AS total_death_count
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY continent
ORDER BY total_death_count DESC NULLS LAST
