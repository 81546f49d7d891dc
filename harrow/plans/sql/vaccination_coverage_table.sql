-- Coverage rows stored with declared types, then the percentage of the stored values.
WITH joined AS (
  SELECT d.continent, d.location, d.report_date, d.population, v.new_vaccinations,
         CAST(trim(v.new_vaccinations) AS BIGINT) AS vaccination_count
  FROM covid_deaths AS d
  JOIN covid_vaccinations AS v ON d.location = v.location AND d.report_date = v.report_date
  WHERE d.continent IS NOT NULL
), stored AS (
  SELECT continent, location, CAST(report_date AS TIMESTAMP) AS report_date,
         CAST(population AS DECIMAL(18, 0)) AS population,
         CAST(trim(new_vaccinations) AS DECIMAL(18, 0)) AS new_vaccinations,
         CAST(SUM(vaccination_count) OVER (PARTITION BY location ORDER BY report_date) AS DECIMAL(18, 0)) AS rolling_people_vaccinated
  FROM joined
)
SELECT *, CAST(rolling_people_vaccinated AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100 AS percent_vaccinated
FROM stored
ORDER BY location, report_date
