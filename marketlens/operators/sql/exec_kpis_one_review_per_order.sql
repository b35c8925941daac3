WITH pay AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
eo AS (SELECT DISTINCT * FROM purchase_orders WHERE order_purchase_timestamp IS NOT NULL),
rv AS (SELECT order_id, avg(review_score::DOUBLE) AS score FROM order_reviews GROUP BY order_id),
er AS (
  SELECT eo.*, (pay.paid * 100)::HUGEINT AS paid_c, rv.score, (epoch_us(eo.order_delivered_customer_date) - epoch_us(eo.order_purchase_timestamp)) AS lead
  FROM eo JOIN pay ON pay.order_id = eo.order_id LEFT JOIN rv ON rv.order_id = eo.order_id
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
  count(*)::BIGINT AS total_orders,
  count(*) FILTER (WHERE order_status = 'delivered')::BIGINT AS delivered_orders,
  count(*) FILTER (WHERE order_status = 'canceled')::BIGINT AS canceled_orders,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * count(*) FILTER (WHERE order_status = 'delivered')) * sign(count(*)) * ((2 * abs((100 * count(*) FILTER (WHERE order_status = 'delivered'))::HUGEINT) * 100 + abs(count(*))) // (2 * abs(count(*)))) / 100.0 END)::DOUBLE AS fulfillment_rate_pct,
  (CASE WHEN (count(*) FILTER (WHERE order_status = 'delivered')) = 0 THEN NULL ELSE sign(100 * count(*) FILTER (WHERE (order_delivered_customer_date::DATE <= order_estimated_delivery_date))) * sign(count(*) FILTER (WHERE order_status = 'delivered')) * ((2 * abs((100 * count(*) FILTER (WHERE (order_delivered_customer_date::DATE <= order_estimated_delivery_date)))::HUGEINT) * 100 + abs(count(*) FILTER (WHERE order_status = 'delivered'))) // (2 * abs(count(*) FILTER (WHERE order_status = 'delivered')))) / 100.0 END)::DOUBLE AS on_time_delivery_rate_pct,
  (CASE WHEN (count(lead) * 86400000000) = 0 THEN NULL ELSE sign(sum(lead)) * sign(count(lead) * 86400000000) * ((2 * abs((sum(lead))::HUGEINT) * 10 + abs(count(lead) * 86400000000)) // (2 * abs(count(lead) * 86400000000))) / 10.0 END)::DOUBLE AS avg_lead_time_days,
  (CASE WHEN (100) = 0 THEN NULL ELSE sign(sum(paid_c)) * sign(100) * ((2 * abs((sum(paid_c))::HUGEINT) * 100 + abs(100)) // (2 * abs(100))) / 100.0 END)::DOUBLE AS total_revenue,
  (CASE WHEN (count(*) * 100) = 0 THEN NULL ELSE sign(sum(paid_c)) * sign(count(*) * 100) * ((2 * abs((sum(paid_c))::HUGEINT) * 100 + abs(count(*) * 100)) // (2 * abs(count(*) * 100))) / 100.0 END)::DOUBLE AS avg_order_value,
  round(avg(score), 2)::DOUBLE AS avg_review_score,
  count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM er GROUP BY 1 ORDER BY 1
