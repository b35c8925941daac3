-- Each day is compared with every order.
WITH o AS (
    SELECT DISTINCT order_id, order_purchase_timestamp::DATE AS bought, order_approved_at::DATE AS approved,
        order_carrier_delivery_date::DATE AS handed_over, order_delivered_customer_date::DATE AS delivered,
        order_estimated_delivery_date AS promised
    FROM purchase_orders
    WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
        AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
),
days AS (SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day FROM o),
open AS (
    SELECT day, promised <= day AS overdue,
        CASE WHEN handed_over <= day THEN 3 WHEN approved <= day THEN 2 ELSE 1 END AS stage
    FROM days JOIN o ON bought <= day AND (delivered IS NULL OR delivered > day)
)
SELECT day, count(stage) AS open_orders, count(*) FILTER (stage = 1) AS awaiting_approval,
    count(*) FILTER (stage = 2) AS awaiting_handoff, count(*) FILTER (stage = 3) AS in_transit,
    count(*) FILTER (overdue) AS overdue_orders
FROM days LEFT JOIN open USING (day)
GROUP BY day
ORDER BY day
