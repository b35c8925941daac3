SELECT count(*)::BIGINT AS orphaned_items FROM order_items i
WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = i.order_id)
