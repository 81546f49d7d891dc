-- Missing values in every column of every raw table (NaN counts as missing).
SELECT 'covid_deaths' AS table_name, 'iso_code' AS column_name, CAST(0 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE iso_code IS NULL) AS BIGINT) AS null_count FROM covid_deaths
UNION ALL
SELECT 'covid_deaths' AS table_name, 'continent' AS column_name, CAST(1 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE continent IS NULL) AS BIGINT) AS null_count FROM covid_deaths
UNION ALL
SELECT 'covid_deaths' AS table_name, 'location' AS column_name, CAST(2 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE location IS NULL) AS BIGINT) AS null_count FROM covid_deaths
UNION ALL
SELECT 'covid_deaths' AS table_name, 'report_date' AS column_name, CAST(3 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE report_date IS NULL) AS BIGINT) AS null_count FROM covid_deaths
UNION ALL
SELECT 'covid_deaths' AS table_name, 'population' AS column_name, CAST(4 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE population IS NULL OR isnan(population)) AS BIGINT) AS null_count FROM covid_deaths
UNION ALL
SELECT 'covid_deaths' AS table_name, 'total_cases' AS column_name, CAST(5 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE total_cases IS NULL OR isnan(total_cases)) AS BIGINT) AS null_count FROM covid_deaths
UNION ALL
SELECT 'covid_deaths' AS table_name, 'new_cases' AS column_name, CAST(6 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE new_cases IS NULL OR isnan(new_cases)) AS BIGINT) AS null_count FROM covid_deaths
UNION ALL
SELECT 'covid_deaths' AS table_name, 'total_deaths' AS column_name, CAST(7 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE total_deaths IS NULL OR isnan(total_deaths)) AS BIGINT) AS null_count FROM covid_deaths
UNION ALL
SELECT 'covid_deaths' AS table_name, 'new_deaths' AS column_name, CAST(8 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE new_deaths IS NULL OR isnan(new_deaths)) AS BIGINT) AS null_count FROM covid_deaths
UNION ALL
SELECT 'covid_deaths' AS table_name, 'reported_at' AS column_name, CAST(9 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE reported_at IS NULL) AS BIGINT) AS null_count FROM covid_deaths
UNION ALL
SELECT 'covid_vaccinations' AS table_name, 'iso_code' AS column_name, CAST(0 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE iso_code IS NULL) AS BIGINT) AS null_count FROM covid_vaccinations
UNION ALL
SELECT 'covid_vaccinations' AS table_name, 'continent' AS column_name, CAST(1 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE continent IS NULL) AS BIGINT) AS null_count FROM covid_vaccinations
UNION ALL
SELECT 'covid_vaccinations' AS table_name, 'location' AS column_name, CAST(2 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE location IS NULL) AS BIGINT) AS null_count FROM covid_vaccinations
UNION ALL
SELECT 'covid_vaccinations' AS table_name, 'report_date' AS column_name, CAST(3 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE report_date IS NULL) AS BIGINT) AS null_count FROM covid_vaccinations
UNION ALL
SELECT 'covid_vaccinations' AS table_name, 'new_tests' AS column_name, CAST(4 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE new_tests IS NULL OR isnan(new_tests)) AS BIGINT) AS null_count FROM covid_vaccinations
UNION ALL
SELECT 'covid_vaccinations' AS table_name, 'total_vaccinations' AS column_name, CAST(5 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE total_vaccinations IS NULL OR isnan(total_vaccinations)) AS BIGINT) AS null_count FROM covid_vaccinations
UNION ALL
SELECT 'covid_vaccinations' AS table_name, 'people_vaccinated' AS column_name, CAST(6 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE people_vaccinated IS NULL OR isnan(people_vaccinated)) AS BIGINT) AS null_count FROM covid_vaccinations
UNION ALL
SELECT 'covid_vaccinations' AS table_name, 'new_vaccinations' AS column_name, CAST(7 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE new_vaccinations IS NULL) AS BIGINT) AS null_count FROM covid_vaccinations
UNION ALL
SELECT 'covid_vaccinations' AS table_name, 'reported_at' AS column_name, CAST(8 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE reported_at IS NULL) AS BIGINT) AS null_count FROM covid_vaccinations
UNION ALL
SELECT 'housing_sales' AS table_name, 'unique_id' AS column_name, CAST(0 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE unique_id IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'parcel_id' AS column_name, CAST(1 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE parcel_id IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'land_use' AS column_name, CAST(2 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE land_use IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'property_address' AS column_name, CAST(3 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE property_address IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'sale_date' AS column_name, CAST(4 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'sale_price' AS column_name, CAST(5 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE sale_price IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'legal_reference' AS column_name, CAST(6 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE legal_reference IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'sold_as_vacant' AS column_name, CAST(7 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE sold_as_vacant IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'owner_name' AS column_name, CAST(8 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE owner_name IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'owner_address' AS column_name, CAST(9 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE owner_address IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'acreage' AS column_name, CAST(10 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE acreage IS NULL OR isnan(acreage)) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'tax_district' AS column_name, CAST(11 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE tax_district IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'land_value' AS column_name, CAST(12 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE land_value IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'building_value' AS column_name, CAST(13 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE building_value IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'total_value' AS column_name, CAST(14 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE total_value IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'year_built' AS column_name, CAST(15 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE year_built IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'bedrooms' AS column_name, CAST(16 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE bedrooms IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'full_bath' AS column_name, CAST(17 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE full_bath IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'housing_sales' AS table_name, 'half_bath' AS column_name, CAST(18 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE half_bath IS NULL) AS BIGINT) AS null_count FROM housing_sales
UNION ALL
SELECT 'crop_yield' AS table_name, 'row_index' AS column_name, CAST(0 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE row_index IS NULL) AS BIGINT) AS null_count FROM crop_yield
UNION ALL
SELECT 'crop_yield' AS table_name, 'area' AS column_name, CAST(1 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE area IS NULL) AS BIGINT) AS null_count FROM crop_yield
UNION ALL
SELECT 'crop_yield' AS table_name, 'item' AS column_name, CAST(2 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE item IS NULL) AS BIGINT) AS null_count FROM crop_yield
UNION ALL
SELECT 'crop_yield' AS table_name, 'crop_year' AS column_name, CAST(3 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE crop_year IS NULL) AS BIGINT) AS null_count FROM crop_yield
UNION ALL
SELECT 'crop_yield' AS table_name, 'yield_hg_ha' AS column_name, CAST(4 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE yield_hg_ha IS NULL) AS BIGINT) AS null_count FROM crop_yield
UNION ALL
SELECT 'crop_yield' AS table_name, 'rainfall_mm' AS column_name, CAST(5 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE rainfall_mm IS NULL OR isnan(rainfall_mm)) AS BIGINT) AS null_count FROM crop_yield
UNION ALL
SELECT 'crop_yield' AS table_name, 'pesticides_tonnes' AS column_name, CAST(6 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE pesticides_tonnes IS NULL OR isnan(pesticides_tonnes)) AS BIGINT) AS null_count FROM crop_yield
UNION ALL
SELECT 'crop_yield' AS table_name, 'avg_temp' AS column_name, CAST(7 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE avg_temp IS NULL OR isnan(avg_temp)) AS BIGINT) AS null_count FROM crop_yield
UNION ALL
SELECT 'yield_requests' AS table_name, 'request_id' AS column_name, CAST(0 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE request_id IS NULL) AS BIGINT) AS null_count FROM yield_requests
UNION ALL
SELECT 'yield_requests' AS table_name, 'requested_at' AS column_name, CAST(1 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE requested_at IS NULL) AS BIGINT) AS null_count FROM yield_requests
UNION ALL
SELECT 'yield_requests' AS table_name, 'area' AS column_name, CAST(2 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE area IS NULL) AS BIGINT) AS null_count FROM yield_requests
UNION ALL
SELECT 'yield_requests' AS table_name, 'item' AS column_name, CAST(3 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE item IS NULL) AS BIGINT) AS null_count FROM yield_requests
UNION ALL
SELECT 'yield_requests' AS table_name, 'crop_year' AS column_name, CAST(4 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE crop_year IS NULL) AS BIGINT) AS null_count FROM yield_requests
UNION ALL
SELECT 'yield_requests' AS table_name, 'rainfall_mm' AS column_name, CAST(5 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE rainfall_mm IS NULL OR isnan(rainfall_mm)) AS BIGINT) AS null_count FROM yield_requests
UNION ALL
SELECT 'yield_requests' AS table_name, 'pesticides_tonnes' AS column_name, CAST(6 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE pesticides_tonnes IS NULL OR isnan(pesticides_tonnes)) AS BIGINT) AS null_count FROM yield_requests
UNION ALL
SELECT 'yield_requests' AS table_name, 'avg_temp' AS column_name, CAST(7 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE avg_temp IS NULL OR isnan(avg_temp)) AS BIGINT) AS null_count FROM yield_requests
UNION ALL
SELECT 'review_pages' AS table_name, 'page_id' AS column_name, CAST(0 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE page_id IS NULL) AS BIGINT) AS null_count FROM review_pages
UNION ALL
SELECT 'review_pages' AS table_name, 'url' AS column_name, CAST(1 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE url IS NULL) AS BIGINT) AS null_count FROM review_pages
UNION ALL
SELECT 'review_pages' AS table_name, 'fetched_at' AS column_name, CAST(2 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE fetched_at IS NULL) AS BIGINT) AS null_count FROM review_pages
UNION ALL
SELECT 'review_pages' AS table_name, 'http_status' AS column_name, CAST(3 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE http_status IS NULL) AS BIGINT) AS null_count FROM review_pages
UNION ALL
SELECT 'review_pages' AS table_name, 'html' AS column_name, CAST(4 AS INTEGER) AS column_position, CAST(count(*) FILTER (WHERE html IS NULL) AS BIGINT) AS null_count FROM review_pages
