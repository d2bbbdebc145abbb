-- The first five subscribers rows by key with the table's row and column counts.
SELECT *, (SELECT count(*) FROM subscribers) AS n_rows, CAST(13 AS INTEGER) AS n_columns
FROM subscribers ORDER BY sub_id LIMIT 5
