-- The 15 most frequent values of every text column of storefront_sessions.
WITH cells AS (
  SELECT 'visitor_ref' AS "column", visitor_ref AS v FROM storefront_sessions
  UNION ALL SELECT 'channel', channel FROM storefront_sessions
  UNION ALL SELECT 'device', device FROM storefront_sessions
  UNION ALL SELECT 'discount_shown', discount_shown FROM storefront_sessions
  UNION ALL SELECT 'coupon_code', coupon_code FROM storefront_sessions
), counts AS (
  SELECT "column", v AS value, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY "column", v
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC) AS INTEGER) AS rank FROM counts
)
SELECT "column", rank, value, n FROM ranked WHERE rank <= 15
