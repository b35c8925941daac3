WITH o AS (SELECT DISTINCT * FROM purchase_orders),
f AS (SELECT *, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) AS lead, (order_delivered_customer_date::DATE <= order_estimated_delivery_date) AS on_time,
        CASE WHEN isodow(order_purchase_timestamp) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type FROM o)
SELECT day_type, count(*)::BIGINT AS order_count,
  (CASE WHEN (count(lead) * 86400000000) = 0 THEN NULL ELSE sign(sum(lead)) * sign(count(lead) * 86400000000) * ((2 * abs((sum(lead))::HUGEINT) * 10 + abs(count(lead) * 86400000000)) // (2 * abs(count(lead) * 86400000000))) / 10.0 END)::DOUBLE AS avg_lead_time_days,
  (CASE WHEN (count(*) FILTER (WHERE order_status = 'delivered')) = 0 THEN NULL ELSE sign(100 * count(*) FILTER (WHERE on_time)) * sign(count(*) FILTER (WHERE order_status = 'delivered')) * ((2 * abs((100 * count(*) FILTER (WHERE on_time))::HUGEINT) * 100 + abs(count(*) FILTER (WHERE order_status = 'delivered'))) // (2 * abs(count(*) FILTER (WHERE order_status = 'delivered')))) / 100.0 END)::DOUBLE AS on_time_rate_pct
FROM f GROUP BY day_type ORDER BY day_type
