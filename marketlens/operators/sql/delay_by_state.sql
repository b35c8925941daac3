WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
f AS (
  SELECT c.customer_state, (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) AS lead,
    o.order_delivered_customer_date::DATE - o.order_estimated_delivery_date AS dl
  FROM o JOIN customers c ON c.customer_id = o.customer_id
)
SELECT customer_state, count(*)::BIGINT AS total_orders,
  (CASE WHEN (count(lead) * 86400000000) = 0 THEN NULL ELSE sign(sum(lead)) * sign(count(lead) * 86400000000) * ((2 * abs((sum(lead))::HUGEINT) * 10 + abs(count(lead) * 86400000000)) // (2 * abs(count(lead) * 86400000000))) / 10.0 END)::DOUBLE AS avg_lead_time_days,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * count(*) FILTER (WHERE dl > 0)) * sign(count(*)) * ((2 * abs((100 * count(*) FILTER (WHERE dl > 0))::HUGEINT) * 100 + abs(count(*))) // (2 * abs(count(*)))) / 100.0 END)::DOUBLE AS late_rate_pct,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(sum(CASE WHEN dl > 0 THEN dl ELSE 0 END)) * sign(count(*)) * ((2 * abs((sum(CASE WHEN dl > 0 THEN dl ELSE 0 END))::HUGEINT) * 10 + abs(count(*))) // (2 * abs(count(*)))) / 10.0 END)::DOUBLE AS avg_days_late_for_late_orders
FROM f GROUP BY customer_state ORDER BY late_rate_pct DESC NULLS LAST, customer_state NULLS LAST
