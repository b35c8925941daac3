WITH o AS (SELECT DISTINCT * FROM purchase_orders), i AS (SELECT DISTINCT * FROM order_items),
d AS (
  SELECT i.seller_id, epoch_us(o.order_carrier_delivery_date) - epoch_us(i.shipping_limit_date) AS over
  FROM i JOIN o ON o.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL AND i.shipping_limit_date IS NOT NULL AND o.order_carrier_delivery_date IS NOT NULL
)
SELECT d.seller_id, any_value(s.seller_state) AS seller_state, count(*)::BIGINT AS dispatched_items,
  (count(*) FILTER (WHERE over > 0))::BIGINT AS late_items,
  100.0::DOUBLE * count(*) FILTER (WHERE over > 0) / count(*) AS late_dispatch_pct,
  sum(over) FILTER (WHERE over > 0)::DOUBLE / count(*) FILTER (WHERE over > 0) / 86400e6 AS avg_days_over_limit
FROM d LEFT JOIN sellers s ON s.seller_id = d.seller_id GROUP BY d.seller_id
