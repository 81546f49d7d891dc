-- What was known of each location's days by each delay, from the versions published until then.
WITH v AS (
  SELECT location, report_date, reported_at, new_cases, new_deaths,
         date_diff('day', report_date, CAST(reported_at AS DATE)) AS delay_days
  FROM covid_deaths WHERE continent IS NOT NULL
), delays AS (SELECT DISTINCT location, delay_days FROM v), known AS (
  SELECT d.location, d.delay_days, v.report_date,
         arg_max(struct_pack(c := coalesce(v.new_cases, 0), d := coalesce(v.new_deaths, 0)), v.reported_at) AS latest
  FROM delays AS d JOIN v ON v.location = d.location AND v.delay_days <= d.delay_days
  GROUP BY d.location, d.delay_days, v.report_date
), summed AS (
  SELECT location, CAST(delay_days AS INTEGER) AS delay_days, count(*) AS published_dates, sum(latest.c) AS known_cases, sum(latest.d) AS known_deaths
  FROM known GROUP BY location, delay_days
)
SELECT *, published_dates * 100.0 / max(published_dates) OVER (PARTITION BY location) AS percent_published,
       known_cases / NULLIF(arg_max(known_cases, delay_days) OVER (PARTITION BY location), 0) * 100 AS percent_cases
FROM summed
