-- Pearson correlation of every ordered pair of numeric columns.
WITH w AS (
  SELECT area, item, crop_year, yield_hg_ha,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rainfall_mm,
         CASE WHEN isnan(pesticides_tonnes) THEN NULL ELSE pesticides_tonnes END AS pesticides_tonnes,
         CASE WHEN isnan(avg_temp) THEN NULL ELSE avg_temp END AS avg_temp
  FROM crop_yield
), d AS (SELECT DISTINCT * FROM w)
SELECT 'crop_year' AS x, 'crop_year' AS y, CASE WHEN count(*) FILTER (WHERE crop_year IS NOT NULL AND crop_year IS NOT NULL) < 2 OR var_pop(CASE WHEN crop_year IS NOT NULL THEN CAST(crop_year AS DOUBLE) END) = 0 OR var_pop(CASE WHEN crop_year IS NOT NULL THEN CAST(crop_year AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(crop_year AS DOUBLE), CAST(crop_year AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'crop_year' AS x, 'yield_hg_ha' AS y, CASE WHEN count(*) FILTER (WHERE crop_year IS NOT NULL AND yield_hg_ha IS NOT NULL) < 2 OR var_pop(CASE WHEN yield_hg_ha IS NOT NULL THEN CAST(crop_year AS DOUBLE) END) = 0 OR var_pop(CASE WHEN crop_year IS NOT NULL THEN CAST(yield_hg_ha AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(yield_hg_ha AS DOUBLE), CAST(crop_year AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'crop_year' AS x, 'rainfall_mm' AS y, CASE WHEN count(*) FILTER (WHERE crop_year IS NOT NULL AND rainfall_mm IS NOT NULL) < 2 OR var_pop(CASE WHEN rainfall_mm IS NOT NULL THEN CAST(crop_year AS DOUBLE) END) = 0 OR var_pop(CASE WHEN crop_year IS NOT NULL THEN CAST(rainfall_mm AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(rainfall_mm AS DOUBLE), CAST(crop_year AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'crop_year' AS x, 'pesticides_tonnes' AS y, CASE WHEN count(*) FILTER (WHERE crop_year IS NOT NULL AND pesticides_tonnes IS NOT NULL) < 2 OR var_pop(CASE WHEN pesticides_tonnes IS NOT NULL THEN CAST(crop_year AS DOUBLE) END) = 0 OR var_pop(CASE WHEN crop_year IS NOT NULL THEN CAST(pesticides_tonnes AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(pesticides_tonnes AS DOUBLE), CAST(crop_year AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'crop_year' AS x, 'avg_temp' AS y, CASE WHEN count(*) FILTER (WHERE crop_year IS NOT NULL AND avg_temp IS NOT NULL) < 2 OR var_pop(CASE WHEN avg_temp IS NOT NULL THEN CAST(crop_year AS DOUBLE) END) = 0 OR var_pop(CASE WHEN crop_year IS NOT NULL THEN CAST(avg_temp AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(avg_temp AS DOUBLE), CAST(crop_year AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'yield_hg_ha' AS x, 'crop_year' AS y, CASE WHEN count(*) FILTER (WHERE yield_hg_ha IS NOT NULL AND crop_year IS NOT NULL) < 2 OR var_pop(CASE WHEN crop_year IS NOT NULL THEN CAST(yield_hg_ha AS DOUBLE) END) = 0 OR var_pop(CASE WHEN yield_hg_ha IS NOT NULL THEN CAST(crop_year AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(crop_year AS DOUBLE), CAST(yield_hg_ha AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'yield_hg_ha' AS x, 'yield_hg_ha' AS y, CASE WHEN count(*) FILTER (WHERE yield_hg_ha IS NOT NULL AND yield_hg_ha IS NOT NULL) < 2 OR var_pop(CASE WHEN yield_hg_ha IS NOT NULL THEN CAST(yield_hg_ha AS DOUBLE) END) = 0 OR var_pop(CASE WHEN yield_hg_ha IS NOT NULL THEN CAST(yield_hg_ha AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(yield_hg_ha AS DOUBLE), CAST(yield_hg_ha AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'yield_hg_ha' AS x, 'rainfall_mm' AS y, CASE WHEN count(*) FILTER (WHERE yield_hg_ha IS NOT NULL AND rainfall_mm IS NOT NULL) < 2 OR var_pop(CASE WHEN rainfall_mm IS NOT NULL THEN CAST(yield_hg_ha AS DOUBLE) END) = 0 OR var_pop(CASE WHEN yield_hg_ha IS NOT NULL THEN CAST(rainfall_mm AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(rainfall_mm AS DOUBLE), CAST(yield_hg_ha AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'yield_hg_ha' AS x, 'pesticides_tonnes' AS y, CASE WHEN count(*) FILTER (WHERE yield_hg_ha IS NOT NULL AND pesticides_tonnes IS NOT NULL) < 2 OR var_pop(CASE WHEN pesticides_tonnes IS NOT NULL THEN CAST(yield_hg_ha AS DOUBLE) END) = 0 OR var_pop(CASE WHEN yield_hg_ha IS NOT NULL THEN CAST(pesticides_tonnes AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(pesticides_tonnes AS DOUBLE), CAST(yield_hg_ha AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'yield_hg_ha' AS x, 'avg_temp' AS y, CASE WHEN count(*) FILTER (WHERE yield_hg_ha IS NOT NULL AND avg_temp IS NOT NULL) < 2 OR var_pop(CASE WHEN avg_temp IS NOT NULL THEN CAST(yield_hg_ha AS DOUBLE) END) = 0 OR var_pop(CASE WHEN yield_hg_ha IS NOT NULL THEN CAST(avg_temp AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(avg_temp AS DOUBLE), CAST(yield_hg_ha AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'rainfall_mm' AS x, 'crop_year' AS y, CASE WHEN count(*) FILTER (WHERE rainfall_mm IS NOT NULL AND crop_year IS NOT NULL) < 2 OR var_pop(CASE WHEN crop_year IS NOT NULL THEN CAST(rainfall_mm AS DOUBLE) END) = 0 OR var_pop(CASE WHEN rainfall_mm IS NOT NULL THEN CAST(crop_year AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(crop_year AS DOUBLE), CAST(rainfall_mm AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'rainfall_mm' AS x, 'yield_hg_ha' AS y, CASE WHEN count(*) FILTER (WHERE rainfall_mm IS NOT NULL AND yield_hg_ha IS NOT NULL) < 2 OR var_pop(CASE WHEN yield_hg_ha IS NOT NULL THEN CAST(rainfall_mm AS DOUBLE) END) = 0 OR var_pop(CASE WHEN rainfall_mm IS NOT NULL THEN CAST(yield_hg_ha AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(yield_hg_ha AS DOUBLE), CAST(rainfall_mm AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'rainfall_mm' AS x, 'rainfall_mm' AS y, CASE WHEN count(*) FILTER (WHERE rainfall_mm IS NOT NULL AND rainfall_mm IS NOT NULL) < 2 OR var_pop(CASE WHEN rainfall_mm IS NOT NULL THEN CAST(rainfall_mm AS DOUBLE) END) = 0 OR var_pop(CASE WHEN rainfall_mm IS NOT NULL THEN CAST(rainfall_mm AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(rainfall_mm AS DOUBLE), CAST(rainfall_mm AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'rainfall_mm' AS x, 'pesticides_tonnes' AS y, CASE WHEN count(*) FILTER (WHERE rainfall_mm IS NOT NULL AND pesticides_tonnes IS NOT NULL) < 2 OR var_pop(CASE WHEN pesticides_tonnes IS NOT NULL THEN CAST(rainfall_mm AS DOUBLE) END) = 0 OR var_pop(CASE WHEN rainfall_mm IS NOT NULL THEN CAST(pesticides_tonnes AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(pesticides_tonnes AS DOUBLE), CAST(rainfall_mm AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'rainfall_mm' AS x, 'avg_temp' AS y, CASE WHEN count(*) FILTER (WHERE rainfall_mm IS NOT NULL AND avg_temp IS NOT NULL) < 2 OR var_pop(CASE WHEN avg_temp IS NOT NULL THEN CAST(rainfall_mm AS DOUBLE) END) = 0 OR var_pop(CASE WHEN rainfall_mm IS NOT NULL THEN CAST(avg_temp AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(avg_temp AS DOUBLE), CAST(rainfall_mm AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'pesticides_tonnes' AS x, 'crop_year' AS y, CASE WHEN count(*) FILTER (WHERE pesticides_tonnes IS NOT NULL AND crop_year IS NOT NULL) < 2 OR var_pop(CASE WHEN crop_year IS NOT NULL THEN CAST(pesticides_tonnes AS DOUBLE) END) = 0 OR var_pop(CASE WHEN pesticides_tonnes IS NOT NULL THEN CAST(crop_year AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(crop_year AS DOUBLE), CAST(pesticides_tonnes AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'pesticides_tonnes' AS x, 'yield_hg_ha' AS y, CASE WHEN count(*) FILTER (WHERE pesticides_tonnes IS NOT NULL AND yield_hg_ha IS NOT NULL) < 2 OR var_pop(CASE WHEN yield_hg_ha IS NOT NULL THEN CAST(pesticides_tonnes AS DOUBLE) END) = 0 OR var_pop(CASE WHEN pesticides_tonnes IS NOT NULL THEN CAST(yield_hg_ha AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(yield_hg_ha AS DOUBLE), CAST(pesticides_tonnes AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'pesticides_tonnes' AS x, 'rainfall_mm' AS y, CASE WHEN count(*) FILTER (WHERE pesticides_tonnes IS NOT NULL AND rainfall_mm IS NOT NULL) < 2 OR var_pop(CASE WHEN rainfall_mm IS NOT NULL THEN CAST(pesticides_tonnes AS DOUBLE) END) = 0 OR var_pop(CASE WHEN pesticides_tonnes IS NOT NULL THEN CAST(rainfall_mm AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(rainfall_mm AS DOUBLE), CAST(pesticides_tonnes AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'pesticides_tonnes' AS x, 'pesticides_tonnes' AS y, CASE WHEN count(*) FILTER (WHERE pesticides_tonnes IS NOT NULL AND pesticides_tonnes IS NOT NULL) < 2 OR var_pop(CASE WHEN pesticides_tonnes IS NOT NULL THEN CAST(pesticides_tonnes AS DOUBLE) END) = 0 OR var_pop(CASE WHEN pesticides_tonnes IS NOT NULL THEN CAST(pesticides_tonnes AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(pesticides_tonnes AS DOUBLE), CAST(pesticides_tonnes AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'pesticides_tonnes' AS x, 'avg_temp' AS y, CASE WHEN count(*) FILTER (WHERE pesticides_tonnes IS NOT NULL AND avg_temp IS NOT NULL) < 2 OR var_pop(CASE WHEN avg_temp IS NOT NULL THEN CAST(pesticides_tonnes AS DOUBLE) END) = 0 OR var_pop(CASE WHEN pesticides_tonnes IS NOT NULL THEN CAST(avg_temp AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(avg_temp AS DOUBLE), CAST(pesticides_tonnes AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'avg_temp' AS x, 'crop_year' AS y, CASE WHEN count(*) FILTER (WHERE avg_temp IS NOT NULL AND crop_year IS NOT NULL) < 2 OR var_pop(CASE WHEN crop_year IS NOT NULL THEN CAST(avg_temp AS DOUBLE) END) = 0 OR var_pop(CASE WHEN avg_temp IS NOT NULL THEN CAST(crop_year AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(crop_year AS DOUBLE), CAST(avg_temp AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'avg_temp' AS x, 'yield_hg_ha' AS y, CASE WHEN count(*) FILTER (WHERE avg_temp IS NOT NULL AND yield_hg_ha IS NOT NULL) < 2 OR var_pop(CASE WHEN yield_hg_ha IS NOT NULL THEN CAST(avg_temp AS DOUBLE) END) = 0 OR var_pop(CASE WHEN avg_temp IS NOT NULL THEN CAST(yield_hg_ha AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(yield_hg_ha AS DOUBLE), CAST(avg_temp AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'avg_temp' AS x, 'rainfall_mm' AS y, CASE WHEN count(*) FILTER (WHERE avg_temp IS NOT NULL AND rainfall_mm IS NOT NULL) < 2 OR var_pop(CASE WHEN rainfall_mm IS NOT NULL THEN CAST(avg_temp AS DOUBLE) END) = 0 OR var_pop(CASE WHEN avg_temp IS NOT NULL THEN CAST(rainfall_mm AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(rainfall_mm AS DOUBLE), CAST(avg_temp AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'avg_temp' AS x, 'pesticides_tonnes' AS y, CASE WHEN count(*) FILTER (WHERE avg_temp IS NOT NULL AND pesticides_tonnes IS NOT NULL) < 2 OR var_pop(CASE WHEN pesticides_tonnes IS NOT NULL THEN CAST(avg_temp AS DOUBLE) END) = 0 OR var_pop(CASE WHEN avg_temp IS NOT NULL THEN CAST(pesticides_tonnes AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(pesticides_tonnes AS DOUBLE), CAST(avg_temp AS DOUBLE)) END AS r FROM d
UNION ALL
SELECT 'avg_temp' AS x, 'avg_temp' AS y, CASE WHEN count(*) FILTER (WHERE avg_temp IS NOT NULL AND avg_temp IS NOT NULL) < 2 OR var_pop(CASE WHEN avg_temp IS NOT NULL THEN CAST(avg_temp AS DOUBLE) END) = 0 OR var_pop(CASE WHEN avg_temp IS NOT NULL THEN CAST(avg_temp AS DOUBLE) END) = 0 THEN NULL ELSE corr(CAST(avg_temp AS DOUBLE), CAST(avg_temp AS DOUBLE)) END AS r FROM d
