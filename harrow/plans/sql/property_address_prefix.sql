-- Each property address cut just after its first comma.
SELECT unique_id, property_address, substr(property_address, 1, strpos(property_address, ',')) AS address_prefix
FROM housing_sales
