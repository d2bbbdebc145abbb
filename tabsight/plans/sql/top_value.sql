-- Most frequent value of each text column of subscribers (ties to the smallest), its count and share.
WITH cells AS (
  SELECT 1 AS ord, 'sub_id' AS "column", sub_id AS v FROM subscribers
  UNION ALL SELECT 2, 'signup_date', signup_date FROM subscribers
  UNION ALL SELECT 3, 'plan_type', plan_type FROM subscribers
  UNION ALL SELECT 9, 'discount_pct', discount_pct FROM subscribers
  UNION ALL SELECT 10, 'auto_renew', auto_renew FROM subscribers
  UNION ALL SELECT 11, 'country', country FROM subscribers
  UNION ALL SELECT 12, 'notes', notes FROM subscribers
), counts AS (
  SELECT ord, "column", v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY ord, "column", v
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ord ORDER BY n DESC, v ASC) AS r,
         sum(n) OVER (PARTITION BY ord) AS total FROM counts
), cols AS (SELECT DISTINCT ord, "column" FROM cells)
SELECT c."column", r.v AS top_value, r.n AS top_count, round(r.n * 100.0 / r.total, 2) AS top_pct
FROM cols c LEFT JOIN ranked r ON r.ord = c.ord AND r.r = 1 ORDER BY c.ord
