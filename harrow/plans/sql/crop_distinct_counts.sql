-- Distinct non-missing values per column of the de-duplicated crop rows.
WITH w AS (
  SELECT area, item, crop_year, yield_hg_ha,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rainfall_mm,
         CASE WHEN isnan(pesticides_tonnes) THEN NULL ELSE pesticides_tonnes END AS pesticides_tonnes,
         CASE WHEN isnan(avg_temp) THEN NULL ELSE avg_temp END AS avg_temp
  FROM crop_yield
), d AS (SELECT DISTINCT * FROM w)
SELECT 'area' AS column_name, CAST(count(DISTINCT area) AS BIGINT) AS distinct_count FROM d
UNION ALL
SELECT 'item' AS column_name, CAST(count(DISTINCT item) AS BIGINT) AS distinct_count FROM d
UNION ALL
SELECT 'crop_year' AS column_name, CAST(count(DISTINCT crop_year) AS BIGINT) AS distinct_count FROM d
UNION ALL
SELECT 'yield_hg_ha' AS column_name, CAST(count(DISTINCT yield_hg_ha) AS BIGINT) AS distinct_count FROM d
UNION ALL
SELECT 'rainfall_mm' AS column_name, CAST(count(DISTINCT rainfall_mm) AS BIGINT) AS distinct_count FROM d
UNION ALL
SELECT 'pesticides_tonnes' AS column_name, CAST(count(DISTINCT pesticides_tonnes) AS BIGINT) AS distinct_count FROM d
UNION ALL
SELECT 'avg_temp' AS column_name, CAST(count(DISTINCT avg_temp) AS BIGINT) AS distinct_count FROM d
