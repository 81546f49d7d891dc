-- Every row and column of the case feed.
SELECT * FROM covid_deaths ORDER BY location NULLS FIRST, report_date NULLS FIRST
