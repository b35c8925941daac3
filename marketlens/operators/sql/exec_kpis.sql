WITH pay AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
eo AS (SELECT DISTINCT * FROM purchase_orders WHERE order_purchase_timestamp IS NOT NULL),
er AS (
  SELECT eo.*, (pay.paid * 100)::HUGEINT AS paid_c, r.review_score, (epoch_us(eo.order_delivered_customer_date) - epoch_us(eo.order_purchase_timestamp)) AS lead
  FROM eo JOIN pay ON pay.order_id = eo.order_id LEFT JOIN order_reviews r ON r.order_id = eo.order_id
),
ek AS (
  SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
    count(DISTINCT order_id)::BIGINT AS total_orders,
    count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered')::BIGINT AS delivered_orders,
    count(DISTINCT order_id) FILTER (WHERE order_status = 'canceled')::BIGINT AS canceled_orders,
    (CASE WHEN (count(DISTINCT order_id)) = 0 THEN NULL ELSE sign(100 * count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered')) * sign(count(DISTINCT order_id)) * ((2 * abs((100 * count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered'))::HUGEINT) * 100 + abs(count(DISTINCT order_id))) // (2 * abs(count(DISTINCT order_id)))) / 100.0 END)::DOUBLE AS fulfillment_rate_pct,
    (CASE WHEN (count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered')) = 0 THEN NULL ELSE sign(100 * count(DISTINCT order_id) FILTER (WHERE (order_delivered_customer_date::DATE <= order_estimated_delivery_date))) * sign(count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered')) * ((2 * abs((100 * count(DISTINCT order_id) FILTER (WHERE (order_delivered_customer_date::DATE <= order_estimated_delivery_date)))::HUGEINT) * 100 + abs(count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered'))) // (2 * abs(count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered')))) / 100.0 END)::DOUBLE AS on_time_delivery_rate_pct,
    (CASE WHEN (count(lead) * 86400000000) = 0 THEN NULL ELSE sign(sum(lead)) * sign(count(lead) * 86400000000) * ((2 * abs((sum(lead))::HUGEINT) * 10 + abs(count(lead) * 86400000000)) // (2 * abs(count(lead) * 86400000000))) / 10.0 END)::DOUBLE AS avg_lead_time_days,
    (CASE WHEN (100) = 0 THEN NULL ELSE sign(sum(paid_c)) * sign(100) * ((2 * abs((sum(paid_c))::HUGEINT) * 100 + abs(100)) // (2 * abs(100))) / 100.0 END)::DOUBLE AS total_revenue,
    (CASE WHEN (count(*) * 100) = 0 THEN NULL ELSE sign(sum(paid_c)) * sign(count(*) * 100) * ((2 * abs((sum(paid_c))::HUGEINT) * 100 + abs(count(*) * 100)) // (2 * abs(count(*) * 100))) / 100.0 END)::DOUBLE AS avg_order_value,
    (CASE WHEN (count(review_score)) = 0 THEN NULL ELSE sign(sum(review_score)) * sign(count(review_score)) * ((2 * abs((sum(review_score))::HUGEINT) * 100 + abs(count(review_score))) // (2 * abs(count(review_score)))) / 100.0 END)::DOUBLE AS avg_review_score,
    count(DISTINCT customer_id)::BIGINT AS unique_customers
  FROM er GROUP BY 1
)
SELECT * FROM ek ORDER BY order_month
