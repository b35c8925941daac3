WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status IN ('delivered', 'shipped', 'invoiced')),
i AS (SELECT DISTINCT * FROM order_items),
p AS (
  SELECT p.*, coalesce(pc.category_name_english, p.product_category_name, 'Uncategorized') AS category
  FROM products p LEFT JOIN product_categories pc ON pc.category_name_portuguese = p.product_category_name
),
r AS (
  SELECT p.category, o.*, rv.review_id, rv.review_score, (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) AS lead
  FROM i JOIN o ON o.order_id = i.order_id JOIN p ON p.product_id = i.product_id
  LEFT JOIN order_reviews rv ON rv.order_id = o.order_id
),
g AS (
  SELECT category, count(DISTINCT order_id) AS total_orders, sum(lead) AS ls, count(lead) AS ln,
    count(DISTINCT order_id) FILTER (WHERE (order_delivered_customer_date::DATE <= order_estimated_delivery_date)) AS ot, count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS dn,
    sum(review_score) AS ss, count(review_score) AS sn, count(review_id) AS rc
  FROM r GROUP BY category
)
SELECT category, total_orders::BIGINT AS total_orders, (CASE WHEN (ln * 86400000000) = 0 THEN NULL ELSE sign(ls) * sign(ln * 86400000000) * ((2 * abs((ls)::HUGEINT) * 10 + abs(ln * 86400000000)) // (2 * abs(ln * 86400000000))) / 10.0 END)::DOUBLE AS avg_lead_time_days,
  (CASE WHEN (dn) = 0 THEN NULL ELSE sign(100 * ot) * sign(dn) * ((2 * abs((100 * ot)::HUGEINT) * 100 + abs(dn)) // (2 * abs(dn))) / 100.0 END)::DOUBLE AS on_time_rate_pct, (CASE WHEN (sn) = 0 THEN NULL ELSE sign(ss) * sign(sn) * ((2 * abs((ss)::HUGEINT) * 100 + abs(sn)) // (2 * abs(sn))) / 100.0 END)::DOUBLE AS avg_review_score, rc::BIGINT AS review_count
FROM g WHERE total_orders >= 100 ORDER BY on_time_rate_pct ASC NULLS LAST, category LIMIT 25
