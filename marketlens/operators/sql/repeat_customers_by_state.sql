WITH o AS (SELECT DISTINCT order_id, customer_id FROM purchase_orders
           WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
pp AS (
  SELECT c.customer_state AS state, c.customer_unique_id, count(*) AS orders
  FROM o JOIN customers c ON c.customer_id = o.customer_id
  WHERE c.customer_unique_id IS NOT NULL GROUP BY 1, 2
)
SELECT state, count(*)::BIGINT AS customers, count(*) FILTER (WHERE orders >= 2)::BIGINT AS repeat_customers,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * count(*) FILTER (WHERE orders >= 2)) * sign(count(*)) * ((2 * abs((100 * count(*) FILTER (WHERE orders >= 2))::HUGEINT) * 100 + abs(count(*))) // (2 * abs(count(*)))) / 100.0 END)::DOUBLE AS repeat_rate_pct,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(sum(orders)) * sign(count(*)) * ((2 * abs((sum(orders))::HUGEINT) * 100 + abs(count(*))) // (2 * abs(count(*)))) / 100.0 END)::DOUBLE AS orders_per_customer
FROM pp GROUP BY state ORDER BY customers DESC, state NULLS LAST
