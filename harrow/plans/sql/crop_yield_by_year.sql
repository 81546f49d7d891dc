-- Mean yield per crop and year over the de-duplicated crop rows.
WITH w AS (
  SELECT area, item, crop_year, yield_hg_ha,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rainfall_mm,
         CASE WHEN isnan(pesticides_tonnes) THEN NULL ELSE pesticides_tonnes END AS pesticides_tonnes,
         CASE WHEN isnan(avg_temp) THEN NULL ELSE avg_temp END AS avg_temp
  FROM crop_yield
), d AS (SELECT DISTINCT * FROM w)
SELECT item, crop_year, count(*) AS row_count, avg(CAST(yield_hg_ha AS DOUBLE)) AS mean_yield
FROM d WHERE item IS NOT NULL AND crop_year IS NOT NULL
GROUP BY item, crop_year ORDER BY item, crop_year
