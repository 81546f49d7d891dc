-- How often each exact spelling of the vacancy flag occurs.
SELECT sold_as_vacant, count(sold_as_vacant) AS sold_as_vacant_count
FROM housing_sales GROUP BY sold_as_vacant ORDER BY sold_as_vacant_count
