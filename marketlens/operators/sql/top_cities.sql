WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
pay AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
d AS (
  SELECT o.*, c.customer_unique_id, c.customer_city, c.customer_state, pay.paid, (pay.paid * 100)::HUGEINT AS paid_c
  FROM o JOIN customers c ON c.customer_id = o.customer_id JOIN pay ON pay.order_id = o.order_id
)
SELECT customer_city AS city, customer_state AS state, count(*)::BIGINT AS total_orders,
  count(DISTINCT customer_unique_id)::BIGINT AS unique_customers, (CASE WHEN (100) = 0 THEN NULL ELSE sign(sum(paid_c)) * sign(100) * ((2 * abs((sum(paid_c))::HUGEINT) * 100 + abs(100)) // (2 * abs(100))) / 100.0 END)::DOUBLE AS total_revenue,
  (CASE WHEN (count(*) * 100) = 0 THEN NULL ELSE sign(sum(paid_c)) * sign(count(*) * 100) * ((2 * abs((sum(paid_c))::HUGEINT) * 100 + abs(count(*) * 100)) // (2 * abs(count(*) * 100))) / 100.0 END)::DOUBLE AS avg_order_value
FROM d GROUP BY 1, 2 ORDER BY total_orders DESC, city NULLS LAST, state NULLS LAST LIMIT 20
