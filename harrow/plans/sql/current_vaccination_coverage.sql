-- Coverage over the latest published version of each (location, day) of both feeds.
WITH d AS (
  SELECT * FROM covid_deaths
  QUALIFY row_number() OVER (PARTITION BY location, report_date ORDER BY reported_at DESC) = 1
), v AS (
  SELECT * FROM covid_vaccinations
  QUALIFY row_number() OVER (PARTITION BY location, report_date ORDER BY reported_at DESC) = 1
), joined AS (
  SELECT d.continent, d.location, d.report_date, d.population, v.new_vaccinations,
         CAST(trim(v.new_vaccinations) AS BIGINT) AS vaccination_count
  FROM d JOIN v ON d.location = v.location AND d.report_date = v.report_date
  WHERE d.continent IS NOT NULL
)
SELECT continent, location, report_date, population, new_vaccinations,
       CAST(SUM(vaccination_count) OVER (PARTITION BY location ORDER BY report_date) AS BIGINT) AS rolling_people_vaccinated,
       CAST(SUM(vaccination_count) OVER (PARTITION BY location ORDER BY report_date) AS DOUBLE)
         / NULLIF(population, 0) * 100 AS percent_vaccinated
FROM joined
