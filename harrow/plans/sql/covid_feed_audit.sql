-- Findings by location and day over the latest version of each day of both feeds.
WITH c AS (
  SELECT * FROM covid_deaths
  QUALIFY row_number() OVER (PARTITION BY location, report_date ORDER BY reported_at DESC) = 1
), v AS (
  SELECT DISTINCT location, report_date FROM covid_vaccinations
), present AS (
  SELECT location, report_date FROM c UNION SELECT location, report_date FROM v
), every_day AS (
  SELECT location, CAST(unnest(generate_series(MIN(report_date), MAX(report_date), INTERVAL 1 DAY)) AS DATE) AS report_date
  FROM present GROUP BY location
), totals AS (
  SELECT location, report_date, 'cases' AS kind, total_cases AS total, new_cases AS daily FROM c
  UNION ALL
  SELECT location, report_date, 'deaths', total_deaths, new_deaths FROM c
), known AS (
  SELECT *, lag(total) OVER (PARTITION BY location, kind ORDER BY report_date) AS earlier
  FROM totals WHERE total IS NOT NULL
)
SELECT location, report_date, 'no_vaccination_row' AS finding FROM c ANTI JOIN v USING (location, report_date)
UNION ALL
SELECT location, report_date, 'no_case_row' FROM v ANTI JOIN c USING (location, report_date)
UNION ALL
SELECT location, report_date, 'missing_day' FROM every_day ANTI JOIN present USING (location, report_date)
UNION ALL
SELECT location, report_date, kind || '_fall' FROM known WHERE total < earlier
UNION ALL
SELECT a.location, a.report_date, a.kind || '_mismatch'
FROM totals AS a JOIN totals AS b
  ON a.location = b.location AND a.kind = b.kind AND b.report_date = a.report_date - 1
WHERE a.total - b.total <> a.daily
