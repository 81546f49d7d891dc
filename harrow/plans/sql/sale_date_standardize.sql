-- Each sale's recorded date-time beside its calendar date.
SELECT unique_id, sale_date, CAST(sale_date AS DATE) AS sale_day FROM housing_sales
