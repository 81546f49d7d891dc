-- Every row and column of the vaccination feed.
SELECT * FROM covid_vaccinations ORDER BY location NULLS FIRST, report_date NULLS FIRST
