WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
i AS (SELECT DISTINCT * FROM order_items),
p AS (
  SELECT p.*, coalesce(pc.category_name_english, p.product_category_name, 'Uncategorized') AS category
  FROM products p LEFT JOIN product_categories pc ON pc.category_name_portuguese = p.product_category_name
),
r AS (SELECT p.category, i.* FROM i JOIN o ON o.order_id = i.order_id JOIN p ON p.product_id = i.product_id),
g AS (
  SELECT category, count(DISTINCT order_id) AS total_orders, count(DISTINCT product_id) AS unique_products,
    count(DISTINCT seller_id) AS seller_count, sum(price) AS pr, sum(freight_value) AS fr, sum(price + freight_value) AS gr,
    sum((price * 100)::HUGEINT) AS pc, count(price) AS pn, min(price) AS min_price, max(price) AS max_price
  FROM r GROUP BY category
)
SELECT category, total_orders::BIGINT AS total_orders, unique_products::BIGINT AS unique_products, seller_count::BIGINT AS seller_count,
  pr::DOUBLE AS total_product_revenue, fr::DOUBLE AS total_freight_revenue, gr::DOUBLE AS total_revenue,
  (CASE WHEN (pn * 100) = 0 THEN NULL ELSE sign(pc) * sign(pn * 100) * ((2 * abs((pc)::HUGEINT) * 100 + abs(pn * 100)) // (2 * abs(pn * 100))) / 100.0 END)::DOUBLE AS avg_item_price, min_price::DOUBLE AS min_price, max_price::DOUBLE AS max_price,
  (CASE WHEN ((sum(gr) OVER () * 100)::HUGEINT) = 0 THEN NULL ELSE sign(100 * (gr * 100)::HUGEINT) * sign((sum(gr) OVER () * 100)::HUGEINT) * ((2 * abs((100 * (gr * 100)::HUGEINT)::HUGEINT) * 100 + abs((sum(gr) OVER () * 100)::HUGEINT)) // (2 * abs((sum(gr) OVER () * 100)::HUGEINT))) / 100.0 END)::DOUBLE AS pct_of_total_revenue
FROM g ORDER BY gr DESC NULLS LAST, category LIMIT 20
