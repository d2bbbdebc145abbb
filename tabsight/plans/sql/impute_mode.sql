-- Most frequent value of each categorical churn feature (ties to the smallest) and its null count.
WITH cells AS (
  SELECT 'plan_type' AS "column", plan_type AS v, NULL::DOUBLE AS num FROM subscribers
  UNION ALL SELECT 'support_tickets', CAST(support_tickets AS VARCHAR), CAST(support_tickets AS DOUBLE) FROM subscribers
  UNION ALL SELECT 'discount_pct', discount_pct, NULL FROM subscribers
  UNION ALL SELECT 'country', country, NULL FROM subscribers
), counts AS (
  SELECT "column", v, num, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY "column", v, num
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, num ASC NULLS LAST, v ASC) AS r FROM counts
)
SELECT r."column", r.v AS mode, r.n AS mode_count, (SELECT count(*) FROM cells c WHERE c."column" = r."column" AND c.v IS NULL) AS n_filled
FROM ranked r WHERE r = 1
