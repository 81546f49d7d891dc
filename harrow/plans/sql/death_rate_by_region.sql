-- Deaths per population of locations, continents and the world.
WITH peaks AS (
  SELECT location, max(continent) AS continent, max(population) AS population, max(total_deaths) AS deaths
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location
), counted AS (SELECT * FROM peaks WHERE population > 0 AND deaths IS NOT NULL), regions AS (
  SELECT 'location' AS region_type, location AS region, population, deaths FROM counted
  UNION ALL SELECT 'continent', continent, population, deaths FROM counted
  UNION ALL SELECT 'world', 'World', population, deaths FROM counted
)
SELECT region_type, region, count(*) AS location_count, sum(population) AS population, sum(deaths) AS total_deaths,
       sum(deaths) / sum(population) * 100 AS percent_died
FROM regions GROUP BY region_type, region ORDER BY percent_died DESC
