-- Whether each text column of subscribers holds only yes/no tokens.
WITH cells AS (
  SELECT 1 AS ord, 'sub_id' AS "column", sub_id AS v FROM subscribers
  UNION ALL SELECT 2, 'signup_date', signup_date FROM subscribers
  UNION ALL SELECT 3, 'plan_type', plan_type FROM subscribers
  UNION ALL SELECT 9, 'discount_pct', discount_pct FROM subscribers
  UNION ALL SELECT 10, 'auto_renew', auto_renew FROM subscribers
  UNION ALL SELECT 11, 'country', country FROM subscribers
  UNION ALL SELECT 12, 'notes', notes FROM subscribers
), tokens AS (
  SELECT ord, "column", v, upper(regexp_replace(v, '^\s+|\s+$', '', 'g')) AS t FROM cells
)
SELECT "column", count(v) AS n_values, count(DISTINCT t) AS n_distinct_tokens,
       count(v) > 0 AND coalesce(bool_and(t IN ('TRUE','FALSE','YES','NO','0','1','T','F','Y','N')), false) AS is_boolean
FROM tokens GROUP BY ord, "column" ORDER BY ord
