SELECT count(*)::BIGINT AS items_missing_product FROM order_items i
WHERE i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
