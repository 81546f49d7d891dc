-- Position, name, type and non-missing count per column of the crop rows.
WITH w AS (
  SELECT area, item, crop_year, yield_hg_ha,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rainfall_mm,
         CASE WHEN isnan(pesticides_tonnes) THEN NULL ELSE pesticides_tonnes END AS pesticides_tonnes,
         CASE WHEN isnan(avg_temp) THEN NULL ELSE avg_temp END AS avg_temp
  FROM crop_yield
), d AS (SELECT DISTINCT * FROM w)
SELECT CAST(0 AS INTEGER) AS column_position, 'area' AS column_name, 'string' AS data_type, CAST(count(area) AS BIGINT) AS non_null_count FROM w
UNION ALL
SELECT CAST(1 AS INTEGER) AS column_position, 'item' AS column_name, 'string' AS data_type, CAST(count(item) AS BIGINT) AS non_null_count FROM w
UNION ALL
SELECT CAST(2 AS INTEGER) AS column_position, 'crop_year' AS column_name, 'int' AS data_type, CAST(count(crop_year) AS BIGINT) AS non_null_count FROM w
UNION ALL
SELECT CAST(3 AS INTEGER) AS column_position, 'yield_hg_ha' AS column_name, 'bigint' AS data_type, CAST(count(yield_hg_ha) AS BIGINT) AS non_null_count FROM w
UNION ALL
SELECT CAST(4 AS INTEGER) AS column_position, 'rainfall_mm' AS column_name, 'double' AS data_type, CAST(count(rainfall_mm) AS BIGINT) AS non_null_count FROM w
UNION ALL
SELECT CAST(5 AS INTEGER) AS column_position, 'pesticides_tonnes' AS column_name, 'double' AS data_type, CAST(count(pesticides_tonnes) AS BIGINT) AS non_null_count FROM w
UNION ALL
SELECT CAST(6 AS INTEGER) AS column_position, 'avg_temp' AS column_name, 'double' AS data_type, CAST(count(avg_temp) AS BIGINT) AS non_null_count FROM w
