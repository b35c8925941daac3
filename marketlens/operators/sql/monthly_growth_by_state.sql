WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
pay AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
d AS (
  SELECT o.*, c.customer_unique_id, c.customer_city, c.customer_state, pay.paid, (pay.paid * 100)::HUGEINT AS paid_c
  FROM o JOIN customers c ON c.customer_id = o.customer_id JOIN pay ON pay.order_id = o.order_id
),
g AS (
  SELECT customer_state AS state, date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
    count(*) AS mo, sum(paid_c) AS rc
  FROM d GROUP BY 1, 2
),
l AS (SELECT *, lag(mo) OVER (PARTITION BY state ORDER BY order_month NULLS LAST) AS prev FROM g)
SELECT state, order_month, mo::BIGINT AS monthly_orders, (CASE WHEN (100) = 0 THEN NULL ELSE sign(rc) * sign(100) * ((2 * abs((rc)::HUGEINT) * 100 + abs(100)) // (2 * abs(100))) / 100.0 END)::DOUBLE AS monthly_revenue,
  (CASE WHEN (prev) = 0 THEN NULL ELSE sign(100 * (mo - prev)) * sign(prev) * ((2 * abs((100 * (mo - prev))::HUGEINT) * 100 + abs(prev)) // (2 * abs(prev))) / 100.0 END)::DOUBLE AS mom_growth_pct
FROM l ORDER BY state NULLS LAST, order_month NULLS LAST
