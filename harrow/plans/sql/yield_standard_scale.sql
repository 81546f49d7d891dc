-- The four numeric features standardized with training means and population deviations.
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
), stats AS (
  SELECT avg(crop_year) AS m1, coalesce(nullif(stddev_pop(crop_year), 0), 1) AS s1,
         avg(rainfall_mm) AS m2, coalesce(nullif(stddev_pop(rainfall_mm), 0), 1) AS s2,
         avg(pesticides_tonnes) AS m3, coalesce(nullif(stddev_pop(pesticides_tonnes), 0), 1) AS s3,
         avg(avg_temp) AS m4, coalesce(nullif(stddev_pop(avg_temp), 0), 1) AS s4
  FROM split WHERE NOT is_test
)
SELECT row_index, is_test,
       (crop_year - m1) / s1 AS crop_year_scaled, (rainfall_mm - m2) / s2 AS rainfall_scaled,
       (pesticides_tonnes - m3) / s3 AS pesticides_scaled, (avg_temp - m4) / s4 AS temp_scaled
FROM split, stats
