-- Surplus copies of whole rows once the row index is ignored.
WITH w AS (
  SELECT area, item, crop_year, yield_hg_ha,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rainfall_mm,
         CASE WHEN isnan(pesticides_tonnes) THEN NULL ELSE pesticides_tonnes END AS pesticides_tonnes,
         CASE WHEN isnan(avg_temp) THEN NULL ELSE avg_temp END AS avg_temp
  FROM crop_yield
), d AS (SELECT DISTINCT * FROM w)
SELECT CAST((SELECT count(*) FROM w) - (SELECT count(*) FROM d) AS BIGINT) AS duplicate_rows
