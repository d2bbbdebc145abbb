-- Mean, median, sample deviation, extremes and adjusted skewness of each numeric-typed subscribers column.
WITH cells AS (
  SELECT 1 AS ord, 'tenure_days' AS "column", CAST(tenure_days AS DOUBLE) AS x FROM subscribers
  UNION ALL SELECT 2, 'usage_score_30d', CASE WHEN isnan(usage_score_30d) THEN NULL ELSE usage_score_30d END FROM subscribers
  UNION ALL SELECT 3, 'support_tickets', CAST(support_tickets AS DOUBLE) FROM subscribers
  UNION ALL SELECT 4, 'login_frequency', CAST(login_frequency AS DOUBLE) FROM subscribers
  UNION ALL SELECT 5, 'revenue_monthly', CASE WHEN isnan(revenue_monthly) THEN NULL ELSE revenue_monthly END FROM subscribers
  UNION ALL SELECT 6, 'churn_flag', CAST(churn_flag AS DOUBLE) FROM subscribers
)
SELECT "column", count(x) AS n, round(avg(x), 4) AS mean, round(median(x), 4) AS median, round(stddev_samp(x), 4) AS std,
       round(min(x), 4) AS min, round(max(x), 4) AS max,
       CASE WHEN count(x) <= 2 THEN NULL WHEN stddev_pop(x) = 0 THEN 0.0 ELSE round(skewness(x), 4) END AS skewness
FROM cells GROUP BY ord, "column" ORDER BY ord
