-- Missing values per column of the crop rows (NaN counts as missing).
WITH w AS (
  SELECT area, item, crop_year, yield_hg_ha,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rainfall_mm,
         CASE WHEN isnan(pesticides_tonnes) THEN NULL ELSE pesticides_tonnes END AS pesticides_tonnes,
         CASE WHEN isnan(avg_temp) THEN NULL ELSE avg_temp END AS avg_temp
  FROM crop_yield
), d AS (SELECT DISTINCT * FROM w)
SELECT 'area' AS column_name, CAST(count(*) - count(area) AS BIGINT) AS null_count FROM w
UNION ALL
SELECT 'item' AS column_name, CAST(count(*) - count(item) AS BIGINT) AS null_count FROM w
UNION ALL
SELECT 'crop_year' AS column_name, CAST(count(*) - count(crop_year) AS BIGINT) AS null_count FROM w
UNION ALL
SELECT 'yield_hg_ha' AS column_name, CAST(count(*) - count(yield_hg_ha) AS BIGINT) AS null_count FROM w
UNION ALL
SELECT 'rainfall_mm' AS column_name, CAST(count(*) - count(rainfall_mm) AS BIGINT) AS null_count FROM w
UNION ALL
SELECT 'pesticides_tonnes' AS column_name, CAST(count(*) - count(pesticides_tonnes) AS BIGINT) AS null_count FROM w
UNION ALL
SELECT 'avg_temp' AS column_name, CAST(count(*) - count(avg_temp) AS BIGINT) AS null_count FROM w
