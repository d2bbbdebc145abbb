-- Pairwise-complete Pearson correlations of the numeric-role subscribers columns, three places.
WITH x AS (
  SELECT CAST(tenure_days AS DOUBLE) AS tenure_days, CASE WHEN isnan(usage_score_30d) THEN NULL ELSE usage_score_30d END AS usage_score_30d,
         CAST(login_frequency AS DOUBLE) AS login_frequency, CASE WHEN isnan(revenue_monthly) THEN NULL ELSE revenue_monthly END AS revenue_monthly
  FROM subscribers
), cols AS (SELECT unnest(['tenure_days', 'usage_score_30d', 'login_frequency', 'revenue_monthly']) AS c),
cells AS (
  SELECT a.c AS col_a, b.c AS col_b,
         CASE a.c WHEN 'tenure_days' THEN x.tenure_days WHEN 'usage_score_30d' THEN x.usage_score_30d
                  WHEN 'login_frequency' THEN x.login_frequency ELSE x.revenue_monthly END AS xa,
         CASE b.c WHEN 'tenure_days' THEN x.tenure_days WHEN 'usage_score_30d' THEN x.usage_score_30d
                  WHEN 'login_frequency' THEN x.login_frequency ELSE x.revenue_monthly END AS xb
  FROM x, cols a, cols b
), s AS (SELECT col_a, col_b, regr_sxy(xb, xa) AS sxy, regr_sxx(xb, xa) AS sxx, regr_syy(xb, xa) AS syy FROM cells GROUP BY col_a, col_b)
SELECT col_a, col_b, CASE WHEN sxx * syy > 0 THEN round(sxy / sqrt(sxx * syy), 3) END AS r FROM s
