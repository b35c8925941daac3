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
),
top AS (SELECT category FROM daily GROUP BY category ORDER BY sum(daily_orders) DESC, category LIMIT 5),
span AS (
  SELECT category, min(order_date) AS first_day, max(order_date) AS last_day FROM daily
  WHERE category IN (SELECT category FROM top) GROUP BY category
  HAVING max(order_date) - min(order_date) + 1 >= 180
),
cal AS (SELECT category, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS order_date FROM span),
dense AS (
  SELECT cal.category, cal.order_date, coalesce(d.daily_orders, 0)::BIGINT AS daily_orders, coalesce(d.daily_revenue, 0)::DOUBLE AS daily_revenue
  FROM cal LEFT JOIN daily d ON d.category = cal.category AND d.order_date = cal.order_date
)
SELECT * FROM dense ORDER BY category, order_date
