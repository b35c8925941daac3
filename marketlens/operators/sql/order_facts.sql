-- One row per order with what its items, payments and reviews add up to.
SELECT
    o.order_id,
    o.order_status,
    CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
    c.customer_unique_id,
    c.customer_state,
    coalesce(i.items, 0) AS items,
    coalesce(i.sellers, 0) AS sellers,
    CAST(coalesce(i.items_value, 0) AS DOUBLE) AS items_value,
    CAST(coalesce(i.freight_value, 0) AS DOUBLE) AS freight_value,
    CAST(coalesce(p.paid_value, 0) AS DOUBLE) AS paid_value,
    coalesce(r.reviews, 0) AS reviews,
    r.avg_review_score,
    date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 AS lead_time_days,
    CAST(o.order_delivered_customer_date AS DATE) - o.order_estimated_delivery_date AS days_late
FROM (SELECT DISTINCT * FROM purchase_orders) o
LEFT JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = o.customer_id
LEFT JOIN (
    SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers, sum(price) AS items_value, sum(freight_value) AS freight_value
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
) i ON i.order_id = o.order_id
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid_value FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id) p ON p.order_id = o.order_id
LEFT JOIN (
    SELECT order_id, count(*) AS reviews, avg(review_score) AS avg_review_score FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id
) r ON r.order_id = o.order_id
