-- The first five rows of the export by row number.
SELECT * FROM crop_yield ORDER BY row_index LIMIT 5
