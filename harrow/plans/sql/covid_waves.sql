-- Waves of high days at most a week apart, with the figures of all days from first to last.
WITH d AS (
  SELECT * FROM covid_deaths
  QUALIFY row_number() OVER (PARTITION BY location, report_date ORDER BY reported_at DESC) = 1
), c AS (SELECT * FROM d WHERE continent IS NOT NULL), trend AS (
  SELECT a.location, a.report_date, SUM(b.new_cases) / NULLIF(ANY_VALUE(a.population), 0) * 100000 AS weekly
  FROM c AS a JOIN c AS b ON a.location = b.location AND b.report_date BETWEEN a.report_date - 6 AND a.report_date
  GROUP BY a.location, a.report_date
), high AS (
  SELECT *, report_date - lag(report_date) OVER (PARTITION BY location ORDER BY report_date) AS apart
  FROM trend WHERE weekly >= 50
), numbered AS (
  SELECT *, sum(CASE WHEN apart <= 7 THEN 0 ELSE 1 END) OVER (PARTITION BY location ORDER BY report_date) AS wave_number FROM high
), waves AS (
  SELECT location, CAST(wave_number AS INTEGER) AS wave_number, min(report_date) AS start_date, max(report_date) AS end_date,
         arg_max(report_date, struct_pack(w := weekly, d := -date_diff('day', DATE '2000-01-01', report_date))) AS peak_date,
         max(weekly) AS peak_weekly_cases_per_100k
  FROM numbered GROUP BY location, wave_number
)
SELECT w.*, sum(c.new_cases) AS new_cases, sum(c.new_deaths) AS new_deaths,
       (SELECT max(report_date) FROM c AS l WHERE l.location = w.location) >= w.end_date + 7 AS is_over
FROM waves AS w JOIN c ON c.location = w.location AND c.report_date BETWEEN w.start_date AND w.end_date
GROUP BY ALL
