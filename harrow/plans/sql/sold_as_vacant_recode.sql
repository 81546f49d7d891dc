-- Each sale's vacancy flag beside its Yes/No form.
SELECT unique_id, sold_as_vacant, CASE WHEN upper(rtrim(sold_as_vacant)) = 'Y' THEN 'Yes' WHEN upper(rtrim(sold_as_vacant)) = 'N' THEN 'No' ELSE sold_as_vacant END AS sold_as_vacant_recoded FROM housing_sales
