-- First day on which each location's vaccinations reached each share of its population.
WITH d AS (
  SELECT * FROM covid_deaths
  QUALIFY row_number() OVER (PARTITION BY location, report_date ORDER BY reported_at DESC) = 1
), v AS (
  SELECT * FROM covid_vaccinations
  QUALIFY row_number() OVER (PARTITION BY location, report_date ORDER BY reported_at DESC) = 1
), counted AS (
  SELECT d.location, d.report_date, d.population, CAST(trim(v.new_vaccinations) AS BIGINT) AS vaccinated
  FROM d JOIN v ON d.location = v.location AND d.report_date = v.report_date
  WHERE d.continent IS NOT NULL
), covered AS (
  SELECT *, CAST(SUM(vaccinated) OVER (PARTITION BY location ORDER BY report_date) AS DOUBLE)
              / NULLIF(population, 0) * 100 AS share
  FROM counted
)
SELECT location, CAST(threshold AS INT) AS threshold_percent,
       MIN(report_date) FILTER (WHERE share >= threshold) AS reached_date,
       CAST(MIN(report_date) FILTER (WHERE share >= threshold) - MIN(report_date) FILTER (WHERE vaccinated > 0) AS INT)
         AS days_needed
FROM covered CROSS JOIN (VALUES (25), (50), (75), (100)) AS t(threshold)
GROUP BY location, threshold
