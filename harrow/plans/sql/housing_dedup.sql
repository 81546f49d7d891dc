-- Raw sales without repeated records, the lowest unique_id kept.
SELECT * FROM housing_sales
QUALIFY row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, CAST(sale_date AS DATE), legal_reference ORDER BY unique_id) = 1
