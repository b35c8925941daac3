WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
pay AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
d AS (
  SELECT o.*, c.customer_unique_id, c.customer_city, c.customer_state, pay.paid, (pay.paid * 100)::HUGEINT AS paid_c
  FROM o JOIN customers c ON c.customer_id = o.customer_id JOIN pay ON pay.order_id = o.order_id
),
x AS (SELECT d.*, r.review_id, r.review_score, (epoch_us(d.order_delivered_customer_date) - epoch_us(d.order_purchase_timestamp)) AS lead FROM d LEFT JOIN order_reviews r ON r.order_id = d.order_id),
g AS (
  SELECT customer_state AS state, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_unique_id) AS unique_customers,
    sum(paid_c) AS rc, count(*) AS n,
    count(DISTINCT order_id) FILTER (WHERE order_delivered_customer_date::DATE > order_estimated_delivery_date) AS late_n,
    count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS del_n,
    sum(lead) AS ls, count(lead) AS ln, sum(review_score) AS ss, count(review_score) AS sn
  FROM x GROUP BY 1
),
rd AS (
  SELECT state, CASE WHEN state IN ('SP','RJ','MG','ES') THEN 'Southeast' WHEN state IN ('RS','SC','PR') THEN 'South'
  WHEN state IN ('BA','PE','CE','MA','PB','RN','AL','SE','PI') THEN 'Northeast'
  WHEN state IN ('PA','AM','RO','AC','AP','RR','TO') THEN 'North' WHEN state IN ('DF','GO','MT','MS') THEN 'Central-West' ELSE 'Other' END AS region, total_orders::BIGINT AS total_orders, unique_customers::BIGINT AS unique_customers,
    (CASE WHEN (100) = 0 THEN NULL ELSE sign(rc) * sign(100) * ((2 * abs((rc)::HUGEINT) * 100 + abs(100)) // (2 * abs(100))) / 100.0 END)::DOUBLE AS total_revenue, (CASE WHEN (n * 100) = 0 THEN NULL ELSE sign(rc) * sign(n * 100) * ((2 * abs((rc)::HUGEINT) * 100 + abs(n * 100)) // (2 * abs(n * 100))) / 100.0 END)::DOUBLE AS avg_order_value,
    (CASE WHEN (del_n) = 0 THEN NULL ELSE sign(100 * late_n) * sign(del_n) * ((2 * abs((100 * late_n)::HUGEINT) * 100 + abs(del_n)) // (2 * abs(del_n))) / 100.0 END)::DOUBLE AS late_delivery_rate_pct, (CASE WHEN (ln * 86400000000) = 0 THEN NULL ELSE sign(ls) * sign(ln * 86400000000) * ((2 * abs((ls)::HUGEINT) * 10 + abs(ln * 86400000000)) // (2 * abs(ln * 86400000000))) / 10.0 END)::DOUBLE AS avg_lead_time_days,
    (CASE WHEN (sn) = 0 THEN NULL ELSE sign(ss) * sign(sn) * ((2 * abs((ss)::HUGEINT) * 100 + abs(sn)) // (2 * abs(sn))) / 100.0 END)::DOUBLE AS avg_review_score
  FROM g
)
SELECT region, sum(total_orders)::BIGINT AS total_orders, (CASE WHEN (100) = 0 THEN NULL ELSE sign(sum((total_revenue * 100)::HUGEINT)) * sign(100) * ((2 * abs((sum((total_revenue * 100)::HUGEINT))::HUGEINT) * 100 + abs(100)) // (2 * abs(100))) / 100.0 END)::DOUBLE AS total_revenue,
  (CASE WHEN (sum(total_orders) * 100) = 0 THEN NULL ELSE sign(sum((total_revenue * 100)::HUGEINT)) * sign(sum(total_orders) * 100) * ((2 * abs((sum((total_revenue * 100)::HUGEINT))::HUGEINT) * 100 + abs(sum(total_orders) * 100)) // (2 * abs(sum(total_orders) * 100))) / 100.0 END)::DOUBLE AS avg_order_value
FROM rd GROUP BY region ORDER BY region
