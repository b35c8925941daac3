WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable') AND order_purchase_timestamp IS NOT NULL),
i AS (SELECT DISTINCT * FROM order_items),
p AS (
  SELECT p.*, coalesce(pc.category_name_english, p.product_category_name, 'Uncategorized') AS category
  FROM products p LEFT JOIN product_categories pc ON pc.category_name_portuguese = p.product_category_name
),
daily AS (
  SELECT o.order_purchase_timestamp::DATE AS order_date, p.category, count(DISTINCT o.order_id)::BIGINT AS daily_orders,
    sum(i.price)::DOUBLE AS daily_revenue
  FROM i JOIN o ON o.order_id = i.order_id JOIN p ON p.product_id = i.product_id
  GROUP BY 1, 2
)
SELECT * FROM daily ORDER BY order_date, category
