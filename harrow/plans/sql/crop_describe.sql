-- Count, mean, sample std, minimum, quartiles and maximum per numeric column.
WITH w AS (
  SELECT area, item, crop_year, yield_hg_ha,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rainfall_mm,
         CASE WHEN isnan(pesticides_tonnes) THEN NULL ELSE pesticides_tonnes END AS pesticides_tonnes,
         CASE WHEN isnan(avg_temp) THEN NULL ELSE avg_temp END AS avg_temp
  FROM crop_yield
), d AS (SELECT DISTINCT * FROM w)
SELECT 'crop_year' AS column_name, count(crop_year) AS non_null, avg(CAST(crop_year AS DOUBLE)) AS mean, stddev_samp(CAST(crop_year AS DOUBLE)) AS std, CAST(min(crop_year) AS DOUBLE) AS minimum, quantile_cont(CAST(crop_year AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(crop_year AS DOUBLE), 0.5) AS median, quantile_cont(CAST(crop_year AS DOUBLE), 0.75) AS q75, CAST(max(crop_year) AS DOUBLE) AS maximum FROM d
UNION ALL
SELECT 'yield_hg_ha' AS column_name, count(yield_hg_ha) AS non_null, avg(CAST(yield_hg_ha AS DOUBLE)) AS mean, stddev_samp(CAST(yield_hg_ha AS DOUBLE)) AS std, CAST(min(yield_hg_ha) AS DOUBLE) AS minimum, quantile_cont(CAST(yield_hg_ha AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(yield_hg_ha AS DOUBLE), 0.5) AS median, quantile_cont(CAST(yield_hg_ha AS DOUBLE), 0.75) AS q75, CAST(max(yield_hg_ha) AS DOUBLE) AS maximum FROM d
UNION ALL
SELECT 'rainfall_mm' AS column_name, count(rainfall_mm) AS non_null, avg(CAST(rainfall_mm AS DOUBLE)) AS mean, stddev_samp(CAST(rainfall_mm AS DOUBLE)) AS std, CAST(min(rainfall_mm) AS DOUBLE) AS minimum, quantile_cont(CAST(rainfall_mm AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(rainfall_mm AS DOUBLE), 0.5) AS median, quantile_cont(CAST(rainfall_mm AS DOUBLE), 0.75) AS q75, CAST(max(rainfall_mm) AS DOUBLE) AS maximum FROM d
UNION ALL
SELECT 'pesticides_tonnes' AS column_name, count(pesticides_tonnes) AS non_null, avg(CAST(pesticides_tonnes AS DOUBLE)) AS mean, stddev_samp(CAST(pesticides_tonnes AS DOUBLE)) AS std, CAST(min(pesticides_tonnes) AS DOUBLE) AS minimum, quantile_cont(CAST(pesticides_tonnes AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(pesticides_tonnes AS DOUBLE), 0.5) AS median, quantile_cont(CAST(pesticides_tonnes AS DOUBLE), 0.75) AS q75, CAST(max(pesticides_tonnes) AS DOUBLE) AS maximum FROM d
UNION ALL
SELECT 'avg_temp' AS column_name, count(avg_temp) AS non_null, avg(CAST(avg_temp AS DOUBLE)) AS mean, stddev_samp(CAST(avg_temp AS DOUBLE)) AS std, CAST(min(avg_temp) AS DOUBLE) AS minimum, quantile_cont(CAST(avg_temp AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(avg_temp AS DOUBLE), 0.5) AS median, quantile_cont(CAST(avg_temp AS DOUBLE), 0.75) AS q75, CAST(max(avg_temp) AS DOUBLE) AS maximum FROM d
