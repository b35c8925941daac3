WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
pay AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
d AS (
  SELECT o.*, c.customer_unique_id, c.customer_city, c.customer_state, pay.paid, (pay.paid * 100)::HUGEINT AS paid_c
  FROM o JOIN customers c ON c.customer_id = o.customer_id JOIN pay ON pay.order_id = o.order_id
),
g AS (
  SELECT customer_state AS state, count(*) AS total_orders, count(DISTINCT customer_unique_id) AS unique_customers,
    sum(paid_c) AS rc, (quantile_cont(paid_c::BIGINT, 0.5) * 2)::HUGEINT AS median_x2
  FROM d GROUP BY customer_state
)
SELECT state, total_orders::BIGINT AS total_orders, unique_customers::BIGINT AS unique_customers,
  (CASE WHEN (100) = 0 THEN NULL ELSE sign(rc) * sign(100) * ((2 * abs((rc)::HUGEINT) * 100 + abs(100)) // (2 * abs(100))) / 100.0 END)::DOUBLE AS total_revenue, (CASE WHEN (total_orders * 100) = 0 THEN NULL ELSE sign(rc) * sign(total_orders * 100) * ((2 * abs((rc)::HUGEINT) * 100 + abs(total_orders * 100)) // (2 * abs(total_orders * 100))) / 100.0 END)::DOUBLE AS avg_order_value,
  (CASE WHEN (200) = 0 THEN NULL ELSE sign(median_x2) * sign(200) * ((2 * abs((median_x2)::HUGEINT) * 100 + abs(200)) // (2 * abs(200))) / 100.0 END)::DOUBLE AS median_order_value,
  (CASE WHEN (sum(rc) OVER ()) = 0 THEN NULL ELSE sign(100 * rc) * sign(sum(rc) OVER ()) * ((2 * abs((100 * rc)::HUGEINT) * 100 + abs(sum(rc) OVER ())) // (2 * abs(sum(rc) OVER ()))) / 100.0 END)::DOUBLE AS pct_of_total_revenue
FROM g ORDER BY total_revenue DESC, state NULLS LAST
