WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT p.*, coalesce(pc.category_name_english, p.product_category_name, 'Uncategorized') AS category
      FROM products p LEFT JOIN product_categories pc ON pc.category_name_portuguese = p.product_category_name),
r AS (
  SELECT p.category AS product_category, o.order_id, (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) AS lead,
    o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date AS late, p.product_weight_g
  FROM o JOIN i ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id
),
g AS (
  SELECT product_category, count(DISTINCT order_id) AS total_orders, sum(lead) AS ls, count(lead) AS ln,
    count(DISTINCT order_id) FILTER (WHERE late) AS late_n,
    sum((product_weight_g * 100)::HUGEINT) AS ws, count(product_weight_g) AS wn
  FROM r GROUP BY product_category
)
SELECT product_category, total_orders::BIGINT AS total_orders,
  (CASE WHEN (ln * 86400000000) = 0 THEN NULL ELSE sign(ls) * sign(ln * 86400000000) * ((2 * abs((ls)::HUGEINT) * 10 + abs(ln * 86400000000)) // (2 * abs(ln * 86400000000))) / 10.0 END)::DOUBLE AS avg_lead_time_days,
  (CASE WHEN (total_orders) = 0 THEN NULL ELSE sign(100 * late_n) * sign(total_orders) * ((2 * abs((100 * late_n)::HUGEINT) * 100 + abs(total_orders)) // (2 * abs(total_orders))) / 100.0 END)::DOUBLE AS late_rate_pct,
  (CASE WHEN (wn * 100) = 0 THEN NULL ELSE sign(ws) * sign(wn * 100) * ((2 * abs((ws)::HUGEINT) * 1 + abs(wn * 100)) // (2 * abs(wn * 100))) / 1.0 END)::DOUBLE AS avg_product_weight_g
FROM g WHERE total_orders >= 50
ORDER BY late_rate_pct DESC NULLS LAST, product_category LIMIT 25
