SELECT order_id, count(*)::BIGINT AS occurrences FROM purchase_orders
GROUP BY order_id HAVING count(*) > 1 ORDER BY occurrences DESC, order_id NULLS LAST LIMIT 10
