-- Core daily figures per row of the case feed.
SELECT location, report_date, total_cases, new_cases, total_deaths, population
FROM covid_deaths ORDER BY location, report_date
