-- Columns of storefront_sessions by share of missing values, smallest first, ties in table order.
WITH cells AS (
  SELECT 1 AS ord, 'session_id' AS "column", count(*) - count(session_id) AS m, count(*) AS n FROM storefront_sessions
  UNION ALL SELECT 2, 'visitor_ref', count(*) - count(visitor_ref), count(*) FROM storefront_sessions
  UNION ALL SELECT 3, 'started_at', count(*) - count(started_at), count(*) FROM storefront_sessions
  UNION ALL SELECT 4, 'channel', count(*) - count(channel), count(*) FROM storefront_sessions
  UNION ALL SELECT 5, 'device', count(*) - count(device), count(*) FROM storefront_sessions
  UNION ALL SELECT 6, 'pages_viewed', count(*) - count(pages_viewed), count(*) FROM storefront_sessions
  UNION ALL SELECT 7, 'minutes_on_site', count(*) - count(CASE WHEN isnan(minutes_on_site) THEN NULL ELSE minutes_on_site END), count(*) FROM storefront_sessions
  UNION ALL SELECT 8, 'cart_items', count(*) - count(cart_items), count(*) FROM storefront_sessions
  UNION ALL SELECT 9, 'discount_shown', count(*) - count(discount_shown), count(*) FROM storefront_sessions
  UNION ALL SELECT 10, 'coupon_code', count(*) - count(coupon_code), count(*) FROM storefront_sessions
  UNION ALL SELECT 11, 'basket_value', count(*) - count(CASE WHEN isnan(basket_value) THEN NULL ELSE basket_value END), count(*) FROM storefront_sessions
  UNION ALL SELECT 12, 'converted', count(*) - count(converted), count(*) FROM storefront_sessions
)
SELECT "column", round(m * 100.0 / n, 2) AS missing_pct,
       CAST(row_number() OVER (ORDER BY m * 1.0 / n, ord) AS INTEGER) AS rank
FROM cells ORDER BY rank
