-- Each year's mean yield against the least-squares line through the other years.
WITH d AS (
  SELECT DISTINCT area, item, crop_year, yield_hg_ha,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rainfall_mm,
         CASE WHEN isnan(pesticides_tonnes) THEN NULL ELSE pesticides_tonnes END AS pesticides_tonnes,
         CASE WHEN isnan(avg_temp) THEN NULL ELSE avg_temp END AS avg_temp
  FROM crop_yield
), m AS (
  SELECT area, item, crop_year, avg(yield_hg_ha) AS mean_yield FROM d GROUP BY ALL
), e AS (
  SELECT a.area, a.item, a.crop_year, any_value(a.mean_yield) AS mean_yield,
         CASE WHEN count(b.crop_year) >= 2
              THEN regr_intercept(b.mean_yield, b.crop_year - a.crop_year) END AS expected_yield
  FROM m AS a LEFT JOIN m AS b ON a.area = b.area AND a.item = b.item AND a.crop_year <> b.crop_year
  GROUP BY a.area, a.item, a.crop_year
)
SELECT *, CASE WHEN expected_yield > 0 THEN mean_yield / expected_yield END AS yield_ratio FROM e
