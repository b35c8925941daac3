WITH i AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT DISTINCT * FROM purchase_orders),
r AS (
  SELECT s.seller_id, s.seller_city, s.seller_state, o.*, i.price, i.freight_value, rv.review_id, rv.review_score,
    (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) AS lead
  FROM sellers s JOIN i ON i.seller_id = s.seller_id JOIN o ON o.order_id = i.order_id
  LEFT JOIN order_reviews rv ON rv.order_id = o.order_id
),
g AS (
  SELECT seller_id, seller_city, seller_state, count(DISTINCT order_id)::BIGINT AS total_orders,
    sum(price + freight_value)::DOUBLE AS total_revenue, (CASE WHEN (count(price) * 100) = 0 THEN NULL ELSE sign(sum((price * 100)::HUGEINT)) * sign(count(price) * 100) * ((2 * abs((sum((price * 100)::HUGEINT))::HUGEINT) * 100 + abs(count(price) * 100)) // (2 * abs(count(price) * 100))) / 100.0 END)::DOUBLE AS avg_item_price,
    (CASE WHEN (count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered')) = 0 THEN NULL ELSE sign(100 * count(DISTINCT order_id) FILTER (WHERE (order_delivered_customer_date::DATE <= order_estimated_delivery_date))) * sign(count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered')) * ((2 * abs((100 * count(DISTINCT order_id) FILTER (WHERE (order_delivered_customer_date::DATE <= order_estimated_delivery_date)))::HUGEINT) * 100 + abs(count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered'))) // (2 * abs(count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered')))) / 100.0 END)::DOUBLE AS on_time_rate_pct,
    (CASE WHEN (count(lead) * 86400000000) = 0 THEN NULL ELSE sign(sum(lead)) * sign(count(lead) * 86400000000) * ((2 * abs((sum(lead))::HUGEINT) * 10 + abs(count(lead) * 86400000000)) // (2 * abs(count(lead) * 86400000000))) / 10.0 END)::DOUBLE AS avg_lead_time_days, (CASE WHEN (count(review_score)) = 0 THEN NULL ELSE sign(sum(review_score)) * sign(count(review_score)) * ((2 * abs((sum(review_score))::HUGEINT) * 100 + abs(count(review_score))) // (2 * abs(count(review_score)))) / 100.0 END)::DOUBLE AS avg_review_score,
    count(review_id)::BIGINT AS total_reviews
  FROM r GROUP BY seller_id, seller_city, seller_state HAVING count(DISTINCT order_id) >= 5
),
b AS (SELECT min((total_revenue * 100)::HUGEINT) AS lo, max((total_revenue * 100)::HUGEINT) AS hi FROM g),
c AS (
  SELECT g.*, (CASE WHEN (1000000 * (hi - lo)) = 0 THEN NULL ELSE sign((4000 * (coalesce(on_time_rate_pct, 0) * 100)::HUGEINT + 75000 * ((coalesce(avg_review_score, 0) * 100)::HUGEINT - 100)) * (hi - lo)
               + 30000000 * ((total_revenue * 100)::HUGEINT - lo)) * sign(1000000 * (hi - lo)) * ((2 * abs(((4000 * (coalesce(on_time_rate_pct, 0) * 100)::HUGEINT + 75000 * ((coalesce(avg_review_score, 0) * 100)::HUGEINT - 100)) * (hi - lo)
               + 30000000 * ((total_revenue * 100)::HUGEINT - lo))::HUGEINT) * 100 + abs(1000000 * (hi - lo))) // (2 * abs(1000000 * (hi - lo)))) / 100.0 END)::DOUBLE AS composite_score,
    CASE WHEN total_orders >= 200 THEN 'High Volume' WHEN total_orders >= 50 THEN 'Mid Volume' ELSE 'Low Volume' END AS volume_tier
  FROM g, b
),
mart AS (SELECT c.*, (rank() OVER (ORDER BY composite_score DESC NULLS FIRST))::INTEGER AS performance_rank FROM c)
SELECT 'state' AS dimension, seller_state AS value, count(*)::BIGINT AS seller_count FROM mart GROUP BY seller_state
UNION ALL
SELECT 'tier' AS dimension, volume_tier AS value, count(*)::BIGINT AS seller_count FROM mart GROUP BY volume_tier
