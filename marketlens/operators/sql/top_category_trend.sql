WITH i AS (SELECT DISTINCT * FROM order_items),
p AS (
  SELECT p.*, coalesce(pc.category_name_english, p.product_category_name, 'Uncategorized') AS category
  FROM products p LEFT JOIN product_categories pc ON pc.category_name_portuguese = p.product_category_name
),
ip AS (SELECT p.category, i.* FROM i JOIN p ON p.product_id = i.product_id),
top AS (SELECT category FROM ip GROUP BY category ORDER BY sum(price) DESC NULLS LAST, category LIMIT 5),
o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable'))
SELECT ip.category, date_trunc('month', o.order_purchase_timestamp)::DATE AS order_month,
  count(DISTINCT o.order_id)::BIGINT AS monthly_orders, sum(ip.price)::DOUBLE AS monthly_revenue
FROM ip JOIN o ON o.order_id = ip.order_id WHERE ip.category IN (SELECT category FROM top)
GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
