-- Classes of plan_type numbered in byte order, with row counts.
WITH c AS (SELECT plan_type AS label_value, count(*) AS n FROM subscribers WHERE plan_type IS NOT NULL GROUP BY plan_type)
SELECT label_value, CAST(row_number() OVER (ORDER BY label_value) - 1 AS INTEGER) AS code, n FROM c
