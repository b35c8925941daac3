WITH i AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT DISTINCT * FROM purchase_orders),
si AS (SELECT i.* FROM i JOIN sellers s ON s.seller_id = i.seller_id),
sales AS (
  SELECT seller_id, count(DISTINCT order_id) AS total_orders, count(DISTINCT product_id) AS unique_products,
    sum(price + freight_value) AS rev, sum((price * 100)::HUGEINT) AS pc, count(price) AS pn,
    sum((freight_value * 100)::HUGEINT) AS fc, count(freight_value) AS fn
  FROM si GROUP BY seller_id
),
dl AS (
  SELECT si.seller_id, count(DISTINCT o.order_id) FILTER (WHERE o.order_delivered_customer_date::DATE <= o.order_estimated_delivery_date) AS ot,
    count(DISTINCT o.order_id) AS dn, sum((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))) AS ls, count((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))) AS ln
  FROM si JOIN o ON o.order_id = si.order_id WHERE o.order_status = 'delivered' GROUP BY si.seller_id
),
rv AS (
  SELECT si.seller_id, sum(r.review_score) AS ss, count(r.review_score) AS sn, count(*) AS pairs
  FROM si JOIN order_reviews r ON r.order_id = si.order_id GROUP BY si.seller_id
),
m AS (
  SELECT s.seller_id, s.seller_city, s.seller_state, total_orders::BIGINT AS total_orders, unique_products::BIGINT AS unique_products,
    rev::DOUBLE AS total_revenue, (CASE WHEN (pn * 100) = 0 THEN NULL ELSE sign(pc) * sign(pn * 100) * ((2 * abs((pc)::HUGEINT) * 100 + abs(pn * 100)) // (2 * abs(pn * 100))) / 100.0 END)::DOUBLE AS avg_item_price, (CASE WHEN (fn * 100) = 0 THEN NULL ELSE sign(fc) * sign(fn * 100) * ((2 * abs((fc)::HUGEINT) * 100 + abs(fn * 100)) // (2 * abs(fn * 100))) / 100.0 END)::DOUBLE AS avg_freight_value,
    coalesce((CASE WHEN (dn) = 0 THEN NULL ELSE sign(100 * ot) * sign(dn) * ((2 * abs((100 * ot)::HUGEINT) * 100 + abs(dn)) // (2 * abs(dn))) / 100.0 END), 0)::DOUBLE AS on_time_rate_pct, coalesce((CASE WHEN (ln * 86400000000) = 0 THEN NULL ELSE sign(ls) * sign(ln * 86400000000) * ((2 * abs((ls)::HUGEINT) * 10 + abs(ln * 86400000000)) // (2 * abs(ln * 86400000000))) / 10.0 END), 0)::DOUBLE AS avg_lead_time_days,
    coalesce((CASE WHEN (sn) = 0 THEN NULL ELSE sign(ss) * sign(sn) * ((2 * abs((ss)::HUGEINT) * 100 + abs(sn)) // (2 * abs(sn))) / 100.0 END), 0)::DOUBLE AS avg_review_score, coalesce(pairs, 0)::BIGINT AS total_reviews
  FROM sales JOIN sellers s ON s.seller_id = sales.seller_id
  LEFT JOIN dl ON dl.seller_id = sales.seller_id LEFT JOIN rv ON rv.seller_id = sales.seller_id
),
q AS (SELECT * FROM m WHERE total_orders >= 5),
b AS (SELECT min((total_revenue * 100)::HUGEINT) AS lo, max((total_revenue * 100)::HUGEINT) AS hi FROM q),
c AS (SELECT q.*, (CASE WHEN (1000000 * (hi - lo)) = 0 THEN NULL ELSE sign((4000 * (on_time_rate_pct * 100)::HUGEINT + 75000 * ((avg_review_score * 100)::HUGEINT - 100)) * (hi - lo) + 30000000 * ((total_revenue * 100)::HUGEINT - lo)) * sign(1000000 * (hi - lo)) * ((2 * abs(((4000 * (on_time_rate_pct * 100)::HUGEINT + 75000 * ((avg_review_score * 100)::HUGEINT - 100)) * (hi - lo) + 30000000 * ((total_revenue * 100)::HUGEINT - lo))::HUGEINT) * 100 + abs(1000000 * (hi - lo))) // (2 * abs(1000000 * (hi - lo)))) / 100.0 END)::DOUBLE AS composite_score FROM q, b)
SELECT seller_id, seller_city, seller_state, total_orders, on_time_rate_pct, avg_review_score, composite_score,
  CASE WHEN on_time_rate_pct < 70 THEN 'Poor Delivery' WHEN avg_review_score < 3 THEN 'Poor Reviews' ELSE 'Low Revenue' END AS primary_issue
FROM c ORDER BY composite_score ASC NULLS LAST, seller_id LIMIT 10
