WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
pay AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
d AS (
  SELECT o.*, c.customer_unique_id, c.customer_city, c.customer_state, pay.paid, (pay.paid * 100)::HUGEINT AS paid_c
  FROM o JOIN customers c ON c.customer_id = o.customer_id JOIN pay ON pay.order_id = o.order_id
),
g AS (SELECT customer_state AS state, count(*) AS total_orders, sum(paid_c) AS rc FROM d GROUP BY 1)
SELECT CASE WHEN state IN ('SP','RJ','MG','ES') THEN 'Southeast' WHEN state IN ('RS','SC','PR') THEN 'South'
  WHEN state IN ('BA','PE','CE','MA','PB','RN','AL','SE','PI') THEN 'Northeast'
  WHEN state IN ('PA','AM','RO','AC','AP','RR','TO') THEN 'North' WHEN state IN ('DF','GO','MT','MS') THEN 'Central-West' ELSE 'Other' END AS region, state, total_orders::BIGINT AS total_orders,
  (CASE WHEN (total_orders * 100) = 0 THEN NULL ELSE sign(rc) * sign(total_orders * 100) * ((2 * abs((rc)::HUGEINT) * 100 + abs(total_orders * 100)) // (2 * abs(total_orders * 100))) / 100.0 END)::DOUBLE AS avg_order_value, (CASE WHEN (100) = 0 THEN NULL ELSE sign(rc) * sign(100) * ((2 * abs((rc)::HUGEINT) * 100 + abs(100)) // (2 * abs(100))) / 100.0 END)::DOUBLE AS total_revenue
FROM g ORDER BY region, total_revenue DESC, state NULLS LAST
