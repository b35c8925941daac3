WITH o AS (SELECT DISTINCT * FROM purchase_orders),
s AS (
  SELECT order_status, count(*) AS order_count, sum(CASE WHEN order_status = 'approved' THEN epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) WHEN order_status = 'delivered' THEN epoch_us(order_delivered_customer_date) - epoch_us(order_approved_at) END) AS step_sum, count(CASE WHEN order_status = 'approved' THEN epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) WHEN order_status = 'delivered' THEN epoch_us(order_delivered_customer_date) - epoch_us(order_approved_at) END) AS step_n
  FROM o GROUP BY order_status
)
SELECT order_status, order_count::BIGINT AS order_count,
  (CASE WHEN (sum(order_count) OVER ()) = 0 THEN NULL ELSE sign(100 * order_count) * sign(sum(order_count) OVER ()) * ((2 * abs((100 * order_count)::HUGEINT) * 100 + abs(sum(order_count) OVER ())) // (2 * abs(sum(order_count) OVER ()))) / 100.0 END)::DOUBLE AS pct_of_all_orders,
  (CASE WHEN (step_n * 86400000000) = 0 THEN NULL ELSE sign(step_sum) * sign(step_n * 86400000000) * ((2 * abs((step_sum)::HUGEINT) * 10 + abs(step_n * 86400000000)) // (2 * abs(step_n * 86400000000))) / 10.0 END)::DOUBLE AS avg_days_in_status
FROM s
ORDER BY CASE order_status WHEN 'created' THEN 0 WHEN 'approved' THEN 1 WHEN 'processing' THEN 2 WHEN 'invoiced' THEN 3
  WHEN 'shipped' THEN 4 WHEN 'delivered' THEN 5 WHEN 'canceled' THEN 6 WHEN 'unavailable' THEN 7 ELSE 8 END, order_status NULLS LAST
