SELECT 'customers' AS table_name, 'pk_customers' AS constraint_name, ((SELECT count(*) FROM customers WHERE customer_id IS NULL) + (SELECT count(*) FROM customers WHERE customer_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)))::BIGINT AS violations
UNION ALL
SELECT 'sellers' AS table_name, 'pk_sellers' AS constraint_name, ((SELECT count(*) FROM sellers WHERE seller_id IS NULL) + (SELECT count(*) FROM sellers WHERE seller_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL)))::BIGINT AS violations
UNION ALL
SELECT 'product_categories' AS table_name, 'pk_product_categories' AS constraint_name, ((SELECT count(*) FROM product_categories WHERE category_name_portuguese IS NULL) + (SELECT count(*) FROM product_categories WHERE category_name_portuguese IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT category_name_portuguese FROM product_categories WHERE category_name_portuguese IS NOT NULL)))::BIGINT AS violations
UNION ALL
SELECT 'products' AS table_name, 'pk_products' AS constraint_name, ((SELECT count(*) FROM products WHERE product_id IS NULL) + (SELECT count(*) FROM products WHERE product_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)))::BIGINT AS violations
UNION ALL
SELECT 'purchase_orders' AS table_name, 'pk_purchase_orders' AS constraint_name, ((SELECT count(*) FROM purchase_orders WHERE order_id IS NULL) + (SELECT count(*) FROM purchase_orders WHERE order_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM purchase_orders WHERE order_id IS NOT NULL)))::BIGINT AS violations
UNION ALL
SELECT 'order_items' AS table_name, 'pk_order_items' AS constraint_name, ((SELECT count(*) FROM order_items WHERE order_id IS NULL OR order_item_id IS NULL) + (SELECT count(*) FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)))::BIGINT AS violations
UNION ALL
SELECT 'order_payments' AS table_name, 'pk_order_payments' AS constraint_name, ((SELECT count(*) FROM order_payments WHERE order_id IS NULL OR payment_sequential IS NULL) + (SELECT count(*) FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)))::BIGINT AS violations
UNION ALL
SELECT 'order_reviews' AS table_name, 'pk_order_reviews' AS constraint_name, ((SELECT count(*) FROM order_reviews WHERE review_id IS NULL OR order_id IS NULL) + (SELECT count(*) FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL)))::BIGINT AS violations
UNION ALL
SELECT 'purchase_orders' AS table_name, 'fk_purchase_orders_customer_id' AS constraint_name, (SELECT count(*) FROM purchase_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = x.customer_id))::BIGINT AS violations
UNION ALL
SELECT 'order_items' AS table_name, 'fk_order_items_order_id' AS constraint_name, (SELECT count(*) FROM order_items x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders y WHERE y.order_id = x.order_id))::BIGINT AS violations
UNION ALL
SELECT 'order_items' AS table_name, 'fk_order_items_product_id' AS constraint_name, (SELECT count(*) FROM order_items x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id))::BIGINT AS violations
UNION ALL
SELECT 'order_items' AS table_name, 'fk_order_items_seller_id' AS constraint_name, (SELECT count(*) FROM order_items x WHERE x.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers y WHERE y.seller_id = x.seller_id))::BIGINT AS violations
UNION ALL
SELECT 'order_payments' AS table_name, 'fk_order_payments_order_id' AS constraint_name, (SELECT count(*) FROM order_payments x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders y WHERE y.order_id = x.order_id))::BIGINT AS violations
UNION ALL
SELECT 'order_reviews' AS table_name, 'fk_order_reviews_order_id' AS constraint_name, (SELECT count(*) FROM order_reviews x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders y WHERE y.order_id = x.order_id))::BIGINT AS violations
UNION ALL
SELECT 'customers' AS table_name, 'nn_customers_customer_unique_id' AS constraint_name, (SELECT count(*) FROM customers WHERE customer_unique_id IS NULL)::BIGINT AS violations
UNION ALL
SELECT 'order_reviews' AS table_name, 'ck_order_reviews_review_score' AS constraint_name, (SELECT count(*) FROM order_reviews WHERE review_score IS NOT NULL AND (review_score < 1 OR review_score > 5))::BIGINT AS violations
