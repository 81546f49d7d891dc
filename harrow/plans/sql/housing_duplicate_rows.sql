-- The surplus copies of repeated sale records, numbered within their group.
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, CAST(sale_date AS DATE), legal_reference ORDER BY unique_id) AS INTEGER) AS row_num
  FROM housing_sales
) WHERE row_num > 1
ORDER BY property_address NULLS FIRST
