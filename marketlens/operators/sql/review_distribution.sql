WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
i AS (SELECT DISTINCT * FROM order_items),
p AS (
  SELECT p.*, coalesce(pc.category_name_english, p.product_category_name, 'Uncategorized') AS category
  FROM products p LEFT JOIN product_categories pc ON pc.category_name_portuguese = p.product_category_name
),
r AS (
  SELECT p.category, rv.review_score
  FROM i JOIN o ON o.order_id = i.order_id JOIN p ON p.product_id = i.product_id JOIN order_reviews rv ON rv.order_id = o.order_id
),
g AS (
  SELECT category, count(*) AS n, count(*) FILTER (WHERE review_score = 1) AS s1, count(*) FILTER (WHERE review_score = 2) AS s2,
    count(*) FILTER (WHERE review_score = 3) AS s3, count(*) FILTER (WHERE review_score = 4) AS s4,
    count(*) FILTER (WHERE review_score = 5) AS s5, sum(review_score) AS ss, count(review_score) AS sn
  FROM r GROUP BY category
)
SELECT category, n::BIGINT AS total_reviews, (CASE WHEN (n) = 0 THEN NULL ELSE sign(100 * s1) * sign(n) * ((2 * abs((100 * s1)::HUGEINT) * 10 + abs(n)) // (2 * abs(n))) / 10.0 END)::DOUBLE AS pct_1_star, (CASE WHEN (n) = 0 THEN NULL ELSE sign(100 * s2) * sign(n) * ((2 * abs((100 * s2)::HUGEINT) * 10 + abs(n)) // (2 * abs(n))) / 10.0 END)::DOUBLE AS pct_2_star,
  (CASE WHEN (n) = 0 THEN NULL ELSE sign(100 * s3) * sign(n) * ((2 * abs((100 * s3)::HUGEINT) * 10 + abs(n)) // (2 * abs(n))) / 10.0 END)::DOUBLE AS pct_3_star, (CASE WHEN (n) = 0 THEN NULL ELSE sign(100 * s4) * sign(n) * ((2 * abs((100 * s4)::HUGEINT) * 10 + abs(n)) // (2 * abs(n))) / 10.0 END)::DOUBLE AS pct_4_star, (CASE WHEN (n) = 0 THEN NULL ELSE sign(100 * s5) * sign(n) * ((2 * abs((100 * s5)::HUGEINT) * 10 + abs(n)) // (2 * abs(n))) / 10.0 END)::DOUBLE AS pct_5_star,
  (CASE WHEN (sn) = 0 THEN NULL ELSE sign(ss) * sign(sn) * ((2 * abs((ss)::HUGEINT) * 100 + abs(sn)) // (2 * abs(sn))) / 100.0 END)::DOUBLE AS avg_score
FROM g WHERE n >= 50 ORDER BY avg_score DESC NULLS LAST, category
