-- The cleaned sales: dates, filled and split addresses, recoded flag, repeats removed.
WITH donors AS (
  SELECT parcel_id, arg_min(property_address, unique_id) AS donor
  FROM housing_sales WHERE property_address IS NOT NULL AND parcel_id IS NOT NULL GROUP BY parcel_id
), filled AS (
  SELECT h.* REPLACE (coalesce(h.property_address, d.donor) AS property_address)
  FROM housing_sales AS h LEFT JOIN donors AS d ON h.parcel_id = d.parcel_id
), cleaned AS (
  SELECT unique_id, parcel_id, land_use, property_address, CAST(sale_date AS DATE) AS sale_date, sale_price,
         legal_reference, CASE WHEN upper(rtrim(sold_as_vacant)) = 'Y' THEN 'Yes' WHEN upper(rtrim(sold_as_vacant)) = 'N' THEN 'No' ELSE sold_as_vacant END AS sold_as_vacant, owner_name, owner_address, acreage, tax_district,
         land_value, building_value, total_value, year_built, bedrooms, full_bath, half_bath,
         CASE WHEN strpos(property_address, ',') > 0 THEN substr(property_address, 1, strpos(property_address, ',') - 1) END AS property_split_address,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substr(property_address, strpos(property_address, ',') + 1, length(rtrim(property_address)))
            ELSE property_address END AS property_split_city,
       CASE WHEN len(string_split(replace(owner_address, ',', '.'), '.')) <= 4
            THEN nullif(string_split(replace(owner_address, ',', '.'), '.')[-3], '') END AS owner_split_address,
       CASE WHEN len(string_split(replace(owner_address, ',', '.'), '.')) <= 4
            THEN nullif(string_split(replace(owner_address, ',', '.'), '.')[-2], '') END AS owner_split_city,
       CASE WHEN len(string_split(replace(owner_address, ',', '.'), '.')) <= 4
            THEN nullif(string_split(replace(owner_address, ',', '.'), '.')[-1], '') END AS owner_split_state
  FROM filled
  QUALIFY row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, CAST(sale_date AS DATE), legal_reference ORDER BY unique_id) = 1
)
SELECT * FROM cleaned
