-- Joined rows, each with its location's total vaccinations.
WITH joined AS (
  SELECT d.continent, d.location, d.report_date, d.population, v.new_vaccinations,
         CAST(trim(v.new_vaccinations) AS BIGINT) AS vaccination_count
  FROM covid_deaths AS d
  JOIN covid_vaccinations AS v ON d.location = v.location AND d.report_date = v.report_date
  WHERE d.continent IS NOT NULL
)
SELECT continent, location, report_date, population, new_vaccinations,
       CAST(SUM(vaccination_count) OVER (PARTITION BY location) AS BIGINT) AS total_people_vaccinated
FROM joined
ORDER BY location, report_date
