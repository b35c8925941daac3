WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
i AS (SELECT DISTINCT * FROM order_items),
r AS (
  SELECT o.order_id, (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) AS lead,
    o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date AS late, i.freight_value,
    CASE WHEN p.product_weight_g < 200 THEN 'Ultra Light (<200g)' WHEN p.product_weight_g < 1000 THEN 'Light (200g-1kg)'
         WHEN p.product_weight_g < 5000 THEN 'Medium (1kg-5kg)' WHEN p.product_weight_g < 15000 THEN 'Heavy (5kg-15kg)'
         ELSE 'Very Heavy (15kg+)' END AS weight_bucket,
    CASE WHEN p.product_weight_g < 200 THEN 0 WHEN p.product_weight_g < 1000 THEN 1 WHEN p.product_weight_g < 5000 THEN 2
         WHEN p.product_weight_g < 15000 THEN 3 ELSE 4 END AS pos
  FROM o JOIN i ON i.order_id = o.order_id JOIN products p ON p.product_id = i.product_id
  WHERE p.product_weight_g IS NOT NULL
)
SELECT weight_bucket, count(DISTINCT order_id)::BIGINT AS order_count,
  (CASE WHEN (count(lead) * 86400000000) = 0 THEN NULL ELSE sign(sum(lead)) * sign(count(lead) * 86400000000) * ((2 * abs((sum(lead))::HUGEINT) * 10 + abs(count(lead) * 86400000000)) // (2 * abs(count(lead) * 86400000000))) / 10.0 END)::DOUBLE AS avg_lead_time_days,
  (CASE WHEN (count(DISTINCT order_id)) = 0 THEN NULL ELSE sign(100 * count(DISTINCT order_id) FILTER (WHERE late)) * sign(count(DISTINCT order_id)) * ((2 * abs((100 * count(DISTINCT order_id) FILTER (WHERE late))::HUGEINT) * 100 + abs(count(DISTINCT order_id))) // (2 * abs(count(DISTINCT order_id)))) / 100.0 END)::DOUBLE AS late_rate_pct,
  (CASE WHEN (count(freight_value) * 100) = 0 THEN NULL ELSE sign(sum((freight_value * 100)::HUGEINT)) * sign(count(freight_value) * 100) * ((2 * abs((sum((freight_value * 100)::HUGEINT))::HUGEINT) * 100 + abs(count(freight_value) * 100)) // (2 * abs(count(freight_value) * 100))) / 100.0 END)::DOUBLE AS avg_freight_charge
FROM r GROUP BY weight_bucket, pos ORDER BY pos
