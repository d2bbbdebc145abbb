-- Discount text of subscribers as numbers; anything but a plain decimal number becomes NULL.
WITH t AS (SELECT sub_id, discount_pct AS raw, regexp_replace(discount_pct, '^\s+|\s+$', '', 'g') AS s FROM subscribers)
SELECT sub_id, raw,
       CASE WHEN regexp_full_match(s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE) END AS value
FROM t
