WITH i AS (SELECT DISTINCT * FROM order_items),
p AS (
  SELECT p.*, coalesce(pc.category_name_english, p.product_category_name, 'Uncategorized') AS category
  FROM products p LEFT JOIN product_categories pc ON pc.category_name_portuguese = p.product_category_name
),
r AS (
  SELECT p.category, i.price,
    CASE WHEN i.price < 50 THEN 'Budget (<R$50)' WHEN i.price < 200 THEN 'Mid-Range (R$50-200)'
         WHEN i.price < 500 THEN 'Premium (R$200-500)' ELSE 'Luxury (R$500+)' END AS price_band,
    CASE WHEN i.price < 50 THEN 0 WHEN i.price < 200 THEN 1 WHEN i.price < 500 THEN 2 ELSE 3 END AS pos
  FROM i JOIN p ON p.product_id = i.product_id
)
SELECT category, price_band, count(*)::BIGINT AS item_count, sum(price)::DOUBLE AS revenue_in_band,
  (CASE WHEN (count(price) * 100) = 0 THEN NULL ELSE sign(sum((price * 100)::HUGEINT)) * sign(count(price) * 100) * ((2 * abs((sum((price * 100)::HUGEINT))::HUGEINT) * 100 + abs(count(price) * 100)) // (2 * abs(count(price) * 100))) / 100.0 END)::DOUBLE AS avg_price
FROM r GROUP BY category, price_band, pos ORDER BY category, pos
