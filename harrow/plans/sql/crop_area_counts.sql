-- De-duplicated rows per area, most frequent first.
WITH w AS (
  SELECT area, item, crop_year, yield_hg_ha,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rainfall_mm,
         CASE WHEN isnan(pesticides_tonnes) THEN NULL ELSE pesticides_tonnes END AS pesticides_tonnes,
         CASE WHEN isnan(avg_temp) THEN NULL ELSE avg_temp END AS avg_temp
  FROM crop_yield
), d AS (SELECT DISTINCT * FROM w)
SELECT area, count(*) AS row_count FROM d WHERE area IS NOT NULL GROUP BY area ORDER BY row_count DESC
