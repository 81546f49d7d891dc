-- Repeatable 80/20 split of the modelling rows by a hash of row_index.
WITH complete AS (
  SELECT * FROM crop_yield
  WHERE area IS NOT NULL AND item IS NOT NULL AND crop_year IS NOT NULL AND yield_hg_ha IS NOT NULL
    AND rainfall_mm IS NOT NULL AND NOT isnan(rainfall_mm)
    AND pesticides_tonnes IS NOT NULL AND NOT isnan(pesticides_tonnes)
    AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
), modelling AS (
  SELECT min(row_index) AS row_index, area, item, crop_year, yield_hg_ha, rainfall_mm, pesticides_tonnes, avg_temp
  FROM complete GROUP BY area, item, crop_year, yield_hg_ha, rainfall_mm, pesticides_tonnes, avg_temp
), split AS (
  SELECT *, ('0x' || substr(md5('0:' || CAST(row_index AS VARCHAR)), 1, 8))::UBIGINT < 858993459 AS is_test
  FROM modelling
)
SELECT row_index, is_test FROM split
