WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
f AS (SELECT order_delivered_customer_date::DATE - order_estimated_delivery_date AS dl FROM o)
SELECT count(*)::BIGINT AS total_delivered,
  count(*) FILTER (WHERE NOT dl > 0)::BIGINT AS on_time,
  count(*) FILTER (WHERE dl > 0)::BIGINT AS late,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * count(*) FILTER (WHERE dl > 0)) * sign(count(*)) * ((2 * abs((100 * count(*) FILTER (WHERE dl > 0))::HUGEINT) * 100 + abs(count(*))) // (2 * abs(count(*)))) / 100.0 END)::DOUBLE AS late_rate_pct,
  (CASE WHEN (count(*) FILTER (WHERE dl > 0)) = 0 THEN NULL ELSE sign(sum(dl) FILTER (WHERE dl > 0)) * sign(count(*) FILTER (WHERE dl > 0)) * ((2 * abs((sum(dl) FILTER (WHERE dl > 0))::HUGEINT) * 10 + abs(count(*) FILTER (WHERE dl > 0))) // (2 * abs(count(*) FILTER (WHERE dl > 0)))) / 10.0 END)::DOUBLE AS avg_days_late,
  (CASE WHEN (count(*) FILTER (WHERE NOT dl > 0)) = 0 THEN NULL ELSE sign(sum(-dl) FILTER (WHERE NOT dl > 0)) * sign(count(*) FILTER (WHERE NOT dl > 0)) * ((2 * abs((sum(-dl) FILTER (WHERE NOT dl > 0))::HUGEINT) * 10 + abs(count(*) FILTER (WHERE NOT dl > 0))) // (2 * abs(count(*) FILTER (WHERE NOT dl > 0)))) / 10.0 END)::DOUBLE AS avg_days_early
FROM f
