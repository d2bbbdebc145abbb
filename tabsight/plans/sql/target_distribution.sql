-- Class counts of churn_flag with shares, number of classes and the majority class.
WITH c AS (SELECT churn_flag AS label, count(*) AS n FROM subscribers WHERE churn_flag IS NOT NULL GROUP BY churn_flag)
SELECT label, n, round(n * 1.0 / sum(n) OVER (), 4) AS share, CAST(count(*) OVER () AS INTEGER) AS n_classes,
       row_number() OVER (ORDER BY n DESC, label ASC) = 1 AS is_majority
FROM c
