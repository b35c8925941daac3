-- Completed orders per seller state and customer state.
WITH shipped AS (
    SELECT
        s.seller_state,
        c.customer_state,
        o.order_id,
        i.freight_value,
        date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) AS lead,
        CAST(o.order_delivered_customer_date AS DATE) > o.order_estimated_delivery_date AS late
    FROM (SELECT DISTINCT * FROM purchase_orders) o
    JOIN (SELECT DISTINCT * FROM order_items) i USING (order_id)
    JOIN sellers s USING (seller_id)
    JOIN customers c USING (customer_id)
    WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
),
lanes AS (SELECT seller_state, customer_state, count(*) AS items, avg(freight_value) AS avg_freight_value FROM shipped GROUP BY ALL),
orders AS (
    SELECT seller_state, customer_state, count(*) AS orders, avg(lead) / 86400000000.0 AS avg_lead_time_days, 100.0 * count(*) FILTER (late) / count(*) AS late_rate_pct
    FROM (SELECT DISTINCT seller_state, customer_state, order_id, lead, late FROM shipped)
    GROUP BY ALL
)
SELECT l.seller_state, l.customer_state, o.orders, l.items, l.avg_freight_value, o.avg_lead_time_days, o.late_rate_pct
FROM lanes l
JOIN orders o ON l.seller_state IS NOT DISTINCT FROM o.seller_state AND l.customer_state IS NOT DISTINCT FROM o.customer_state
