-- Orders whose payments differ from the value of their items with freight.
WITH totals AS (
    SELECT
        o.order_id,
        o.order_status,
        (SELECT sum(coalesce(price, 0) + freight_value) FROM (SELECT DISTINCT * FROM order_items) i WHERE i.order_id = o.order_id) AS items,
        (SELECT sum(payment_value) FROM (SELECT DISTINCT * FROM order_payments) p WHERE p.order_id = o.order_id) AS paid
    FROM (SELECT DISTINCT order_id, order_status FROM purchase_orders) o
)
SELECT
    order_id,
    order_status,
    CAST(coalesce(items, 0) AS DOUBLE) AS items_value,
    CAST(coalesce(paid, 0) AS DOUBLE) AS paid_value,
    CAST(coalesce(paid, 0) - coalesce(items, 0) AS DOUBLE) AS difference,
    CASE WHEN paid IS NULL THEN 'unpaid' WHEN items IS NULL THEN 'no_items' WHEN paid > items THEN 'overpaid' ELSE 'underpaid' END AS issue
FROM totals
WHERE paid IS NULL OR items IS NULL OR paid <> items
