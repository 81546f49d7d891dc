-- One row per non-aggregate location: peaks and vaccination share.
WITH joined AS (
  SELECT d.continent, d.location, d.report_date, d.population, v.new_vaccinations,
         CAST(trim(v.new_vaccinations) AS BIGINT) AS vaccination_count
  FROM covid_deaths AS d
  JOIN covid_vaccinations AS v ON d.location = v.location AND d.report_date = v.report_date
  WHERE d.continent IS NOT NULL
), peaks AS (
  SELECT location, max(continent) AS continent, max(population) AS population,
         max(total_cases) AS max_total_cases, max(total_deaths) AS max_total_deaths,
         max(total_cases / NULLIF(population, 0) * 100) AS max_percent_infected
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location
), vaccinated AS (
  SELECT location, CAST(SUM(vaccination_count) AS BIGINT) AS total_people_vaccinated
  FROM joined GROUP BY location
)
SELECT p.location, p.continent, p.population, p.max_total_cases, p.max_total_deaths, p.max_percent_infected,
       v.total_people_vaccinated,
       CAST(v.total_people_vaccinated AS DOUBLE) / NULLIF(p.population, 0) * 100 AS percent_vaccinated
FROM peaks AS p LEFT JOIN vaccinated AS v ON p.location = v.location
