-- Seven-day averages, weekly incidence and growth over the latest version of each day.
WITH d AS (
  SELECT * FROM covid_deaths
  QUALIFY row_number() OVER (PARTITION BY location, report_date ORDER BY reported_at DESC) = 1
)
SELECT a.location, a.report_date,
       AVG(b.new_cases) FILTER (WHERE b.report_date > a.report_date - 7) AS avg_new_cases,
       AVG(b.new_deaths) FILTER (WHERE b.report_date > a.report_date - 7) AS avg_new_deaths,
       SUM(b.new_cases) FILTER (WHERE b.report_date > a.report_date - 7) / NULLIF(ANY_VALUE(a.population), 0) * 100000
         AS weekly_cases_per_100k,
       CASE WHEN AVG(b.new_cases) FILTER (WHERE b.report_date <= a.report_date - 7) > 0
            THEN AVG(b.new_cases) FILTER (WHERE b.report_date > a.report_date - 7)
                 / AVG(b.new_cases) FILTER (WHERE b.report_date <= a.report_date - 7) END AS case_growth
FROM d AS a JOIN d AS b
  ON a.location = b.location AND b.report_date BETWEEN a.report_date - 13 AND a.report_date
WHERE a.continent IS NOT NULL AND b.continent IS NOT NULL
GROUP BY a.location, a.report_date
