SELECT order_id, count(*)::BIGINT AS review_count FROM order_reviews
GROUP BY order_id HAVING count(*) > 1 ORDER BY review_count DESC, order_id NULLS LAST LIMIT 10
