SELECT 'customers' AS table_name, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'sellers' AS table_name, count(*)::BIGINT AS row_count FROM sellers
UNION ALL
SELECT 'product_categories' AS table_name, count(*)::BIGINT AS row_count FROM product_categories
UNION ALL
SELECT 'products' AS table_name, count(*)::BIGINT AS row_count FROM products
UNION ALL
SELECT 'purchase_orders' AS table_name, count(*)::BIGINT AS row_count FROM purchase_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*)::BIGINT AS row_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*)::BIGINT AS row_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*)::BIGINT AS row_count FROM order_reviews
UNION ALL
SELECT 'geolocation' AS table_name, count(*)::BIGINT AS row_count FROM geolocation
