-- Rows, missing cells (NULL or NaN) and exact distinct values of every subscribers column.
WITH cells AS (
  SELECT 1 AS ord, 'sub_id' AS "column", sub_id AS v FROM subscribers
  UNION ALL SELECT 2, 'signup_date', signup_date FROM subscribers
  UNION ALL SELECT 3, 'plan_type', plan_type FROM subscribers
  UNION ALL SELECT 4, 'tenure_days', CAST(tenure_days AS VARCHAR) FROM subscribers
  UNION ALL SELECT 5, 'usage_score_30d', CASE WHEN isnan(usage_score_30d) THEN NULL ELSE CAST(usage_score_30d AS VARCHAR) END FROM subscribers
  UNION ALL SELECT 6, 'support_tickets', CAST(support_tickets AS VARCHAR) FROM subscribers
  UNION ALL SELECT 7, 'login_frequency', CAST(login_frequency AS VARCHAR) FROM subscribers
  UNION ALL SELECT 8, 'revenue_monthly', CASE WHEN isnan(revenue_monthly) THEN NULL ELSE CAST(revenue_monthly AS VARCHAR) END FROM subscribers
  UNION ALL SELECT 9, 'discount_pct', discount_pct FROM subscribers
  UNION ALL SELECT 10, 'auto_renew', auto_renew FROM subscribers
  UNION ALL SELECT 11, 'country', country FROM subscribers
  UNION ALL SELECT 12, 'notes', notes FROM subscribers
  UNION ALL SELECT 13, 'churn_flag', CAST(churn_flag AS VARCHAR) FROM subscribers
)
SELECT "column",
       count(*) AS "count",
       count(*) - count(v) AS missing,
       round((count(*) - count(v)) * 100.0 / count(*), 2) AS missing_pct,
       count(DISTINCT v) AS n_unique,
       round(count(DISTINCT v) / greatest(count(v), 1), 4) AS unique_ratio
FROM cells GROUP BY "column", ord ORDER BY ord
