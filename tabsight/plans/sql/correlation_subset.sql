-- Pairwise-complete correlations among the basket drivers of storefront_sessions, two places.
WITH x AS (
  SELECT CAST(pages_viewed AS DOUBLE) AS pages_viewed, CASE WHEN isnan(minutes_on_site) THEN NULL ELSE minutes_on_site END AS minutes_on_site,
         CAST(cart_items AS DOUBLE) AS cart_items, CASE WHEN isnan(basket_value) THEN NULL ELSE basket_value END AS basket_value
  FROM storefront_sessions
), cells AS (
  SELECT 'pages_viewed' AS a, 'pages_viewed' AS b, pages_viewed AS xa, pages_viewed AS xb FROM x
  UNION ALL SELECT 'pages_viewed', 'minutes_on_site', pages_viewed, minutes_on_site FROM x
  UNION ALL SELECT 'pages_viewed', 'cart_items', pages_viewed, cart_items FROM x
  UNION ALL SELECT 'pages_viewed', 'basket_value', pages_viewed, basket_value FROM x
  UNION ALL SELECT 'minutes_on_site', 'pages_viewed', minutes_on_site, pages_viewed FROM x
  UNION ALL SELECT 'minutes_on_site', 'minutes_on_site', minutes_on_site, minutes_on_site FROM x
  UNION ALL SELECT 'minutes_on_site', 'cart_items', minutes_on_site, cart_items FROM x
  UNION ALL SELECT 'minutes_on_site', 'basket_value', minutes_on_site, basket_value FROM x
  UNION ALL SELECT 'cart_items', 'pages_viewed', cart_items, pages_viewed FROM x
  UNION ALL SELECT 'cart_items', 'minutes_on_site', cart_items, minutes_on_site FROM x
  UNION ALL SELECT 'cart_items', 'cart_items', cart_items, cart_items FROM x
  UNION ALL SELECT 'cart_items', 'basket_value', cart_items, basket_value FROM x
  UNION ALL SELECT 'basket_value', 'pages_viewed', basket_value, pages_viewed FROM x
  UNION ALL SELECT 'basket_value', 'minutes_on_site', basket_value, minutes_on_site FROM x
  UNION ALL SELECT 'basket_value', 'cart_items', basket_value, cart_items FROM x
  UNION ALL SELECT 'basket_value', 'basket_value', basket_value, basket_value FROM x
), s AS (
  SELECT a, b, regr_sxy(xb, xa) AS sxy, regr_sxx(xb, xa) AS sxx, regr_syy(xb, xa) AS syy FROM cells GROUP BY a, b
)
SELECT a AS col_a, b AS col_b, CASE WHEN sxx * syy > 0 THEN round(sxy / sqrt(sxx * syy), 2) END AS r FROM s
