WITH o AS (SELECT DISTINCT * FROM purchase_orders),
m AS (
  SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
    count(*) AS total_orders,
    count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
    count(*) FILTER (WHERE (order_delivered_customer_date::DATE <= order_estimated_delivery_date)) AS on_time_orders,
    sum((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))) AS lead_sum,
    count((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))) AS lead_n
  FROM o GROUP BY 1
)
SELECT order_month, total_orders::BIGINT AS total_orders, delivered_orders::BIGINT AS delivered_orders,
  on_time_orders::BIGINT AS on_time_orders,
  (CASE WHEN (delivered_orders) = 0 THEN NULL ELSE sign(100 * on_time_orders) * sign(delivered_orders) * ((2 * abs((100 * on_time_orders)::HUGEINT) * 100 + abs(delivered_orders)) // (2 * abs(delivered_orders))) / 100.0 END)::DOUBLE AS on_time_rate_pct,
  (CASE WHEN (lead_n * 86400000000) = 0 THEN NULL ELSE sign(lead_sum) * sign(lead_n * 86400000000) * ((2 * abs((lead_sum)::HUGEINT) * 10 + abs(lead_n * 86400000000)) // (2 * abs(lead_n * 86400000000))) / 10.0 END)::DOUBLE AS avg_lead_time_days,
  (total_orders - lag(total_orders) OVER (ORDER BY order_month NULLS LAST))::BIGINT AS mom_order_volume_change
FROM m ORDER BY order_month NULLS LAST
