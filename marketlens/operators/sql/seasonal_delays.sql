WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
f AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, month(order_purchase_timestamp) AS month_num,
    rpad(strftime(order_purchase_timestamp, '%B'), 9, ' ') AS month_name, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) AS lead,
    order_delivered_customer_date::DATE > order_estimated_delivery_date AS late
  FROM o
)
SELECT purchase_month, month_num::INTEGER AS month_num, month_name, count(*)::BIGINT AS orders_placed,
  (CASE WHEN (count(lead) * 86400000000) = 0 THEN NULL ELSE sign(sum(lead)) * sign(count(lead) * 86400000000) * ((2 * abs((sum(lead))::HUGEINT) * 10 + abs(count(lead) * 86400000000)) // (2 * abs(count(lead) * 86400000000))) / 10.0 END)::DOUBLE AS avg_lead_time_days,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * count(*) FILTER (WHERE late)) * sign(count(*)) * ((2 * abs((100 * count(*) FILTER (WHERE late))::HUGEINT) * 100 + abs(count(*))) // (2 * abs(count(*)))) / 100.0 END)::DOUBLE AS late_rate_pct
FROM f GROUP BY 1, 2, 3 ORDER BY purchase_month NULLS LAST
