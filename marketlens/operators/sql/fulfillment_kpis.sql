WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status = 'delivered'),
f AS (
  SELECT *,
    (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) AS lead_us,
    epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS appr_us,
    epoch_us(order_estimated_delivery_date::TIMESTAMP) - epoch_us(order_delivered_customer_date) AS early_us,
    (order_delivered_customer_date::DATE <= order_estimated_delivery_date) AS on_time
  FROM o
)
SELECT
  count(*)::BIGINT AS total_orders,
  count(*) FILTER (WHERE on_time)::BIGINT AS delivered_on_time,
  (CASE WHEN (count(order_delivered_customer_date)) = 0 THEN NULL ELSE sign(100 * count(*) FILTER (WHERE on_time)) * sign(count(order_delivered_customer_date)) * ((2 * abs((100 * count(*) FILTER (WHERE on_time))::HUGEINT) * 100 + abs(count(order_delivered_customer_date))) // (2 * abs(count(order_delivered_customer_date)))) / 100.0 END)::DOUBLE AS on_time_delivery_rate_pct,
  (CASE WHEN (count(lead_us) * 86400000000) = 0 THEN NULL ELSE sign(sum(lead_us)) * sign(count(lead_us) * 86400000000) * ((2 * abs((sum(lead_us))::HUGEINT) * 10 + abs(count(lead_us) * 86400000000)) // (2 * abs(count(lead_us) * 86400000000))) / 10.0 END)::DOUBLE AS avg_lead_time_days,
  (CASE WHEN (count(appr_us) * 3600000000) = 0 THEN NULL ELSE sign(sum(appr_us)) * sign(count(appr_us) * 3600000000) * ((2 * abs((sum(appr_us))::HUGEINT) * 10 + abs(count(appr_us) * 3600000000)) // (2 * abs(count(appr_us) * 3600000000))) / 10.0 END)::DOUBLE AS avg_approval_lag_hours,
  (CASE WHEN (count(early_us) * 86400000000) = 0 THEN NULL ELSE sign(sum(early_us)) * sign(count(early_us) * 86400000000) * ((2 * abs((sum(early_us))::HUGEINT) * 10 + abs(count(early_us) * 86400000000)) // (2 * abs(count(early_us) * 86400000000))) / 10.0 END)::DOUBLE AS avg_days_early_positive_late_negative
FROM f
