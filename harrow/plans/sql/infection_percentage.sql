-- Share of the population with a recorded case, per row.
SELECT location, report_date, population, total_cases,
       total_cases / NULLIF(population, 0) * 100 AS percent_population_infected
FROM covid_deaths ORDER BY location, report_date
