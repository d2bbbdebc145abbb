-- Share of each text column of subscribers whose values parse as dates, over all rows.
WITH cells AS (
  SELECT 1 AS ord, 'sub_id' AS "column", sub_id AS v FROM subscribers
  UNION ALL SELECT 2, 'signup_date', signup_date FROM subscribers
  UNION ALL SELECT 3, 'plan_type', plan_type FROM subscribers
  UNION ALL SELECT 9, 'discount_pct', discount_pct FROM subscribers
  UNION ALL SELECT 10, 'auto_renew', auto_renew FROM subscribers
  UNION ALL SELECT 11, 'country', country FROM subscribers
  UNION ALL SELECT 12, 'notes', notes FROM subscribers
), t AS (SELECT ord, "column", v, regexp_replace(v, '^\s+|\s+$', '', 'g') AS s FROM cells),
p AS (
  SELECT ord, "column", v, CASE
    WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')
    WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(s, '%m/%d/%Y')
    WHEN regexp_full_match(s, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN try_strptime(s, '%d %b %Y')
  END AS ts FROM t
)
SELECT "column", count(v) AS n_values, count(ts) AS n_parsed,
       CASE WHEN count(v) > 0 THEN round(count(ts) * 1.0 / count(v), 4) END AS parsed_share,
       coalesce(count(ts) * 1.0 / nullif(count(v), 0) > 0.7, false) AS is_datetime
FROM p GROUP BY ord, "column" ORDER BY ord
