-- Header fields of each upload whose lower-cased name suggests revenue.
WITH h AS (
  SELECT upload_id, unnest(string_split(line, ',')) AS raw, generate_subscripts(string_split(line, ','), 1) AS col_ordinal
  FROM upload_lines WHERE line_no = 1
), n AS (SELECT upload_id, CAST(col_ordinal AS INTEGER) AS col_ordinal, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS col_name FROM h)
SELECT upload_id, col_ordinal, col_name FROM n
WHERE regexp_matches(lower(col_name), 'revenue|sales|price|amount|value|mrr|arr')
