-- Stored pages of one business within an inclusive page range.
WITH tagged AS (
  SELECT page_id, url,
         regexp_extract(url, '/review/([^/?#]*)', 1) AS business,
         regexp_extract(url, '\?(?:[^#]*&)?page=([^&#]*)', 1) AS raw_page
  FROM review_pages
)
SELECT page_id, url,
       CASE WHEN regexp_full_match(raw_page, '[+-]?[0-9]+') THEN TRY_CAST(raw_page AS INTEGER) END AS page_number
FROM tagged
WHERE business = 'www.skyway-regional.example'
  AND CASE WHEN regexp_full_match(raw_page, '[+-]?[0-9]+') THEN TRY_CAST(raw_page AS INTEGER) END BETWEEN 1 AND 462
