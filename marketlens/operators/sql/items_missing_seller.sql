SELECT count(*)::BIGINT AS items_missing_seller FROM order_items i
WHERE i.seller_id IS NULL OR NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)
