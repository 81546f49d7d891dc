-- Runs of pages that failed or were never requested, page by page.
WITH tagged AS (
  SELECT regexp_extract(url, '/review/([^/?#]*)', 1) AS business, http_status,
         regexp_extract(url, '\?(?:[^#]*&)?page=([^&#]*)', 1) AS raw_page
  FROM review_pages
), known AS (
  SELECT business, TRY_CAST(raw_page AS INTEGER) AS page, bool_or(http_status = 200) AS fetched
  FROM tagged WHERE regexp_full_match(raw_page, '[+-]?[0-9]+') AND TRY_CAST(raw_page AS INTEGER) >= 1
  GROUP BY ALL
), every AS (
  SELECT business, unnest(range(1, max(page) + 1))::INTEGER AS page FROM known GROUP BY business
), missing AS (
  SELECT e.business, e.page, CASE WHEN k.page IS NULL THEN 'never_fetched' ELSE 'failed' END AS reason
  FROM every AS e LEFT JOIN known AS k USING (business, page) WHERE k.fetched IS NOT TRUE
), runs AS (
  SELECT *, page - row_number() OVER (PARTITION BY business, reason ORDER BY page) AS run FROM missing
)
SELECT business, min(page) AS first_page, max(page) AS last_page, reason FROM runs GROUP BY business, reason, run
