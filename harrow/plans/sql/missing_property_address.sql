-- Sales without a property address, by parcel.
SELECT * FROM housing_sales WHERE property_address IS NULL ORDER BY parcel_id
