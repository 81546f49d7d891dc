-- Missing property addresses filled from the lowest-numbered sale of the parcel that has one.
WITH donors AS (
  SELECT parcel_id, arg_min(property_address, unique_id) AS donor
  FROM housing_sales WHERE property_address IS NOT NULL AND parcel_id IS NOT NULL GROUP BY parcel_id
), filled AS (
  SELECT h.* REPLACE (coalesce(h.property_address, d.donor) AS property_address)
  FROM housing_sales AS h LEFT JOIN donors AS d ON h.parcel_id = d.parcel_id
)
SELECT * FROM filled
