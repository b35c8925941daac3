SELECT count(*)::BIGINT AS total_orders,
  count(*) FILTER (WHERE order_purchase_timestamp IS NULL)::BIGINT AS null_purchase_ts,
  count(*) FILTER (WHERE order_approved_at IS NULL)::BIGINT AS null_approved_at,
  count(*) FILTER (WHERE order_carrier_delivery_date IS NULL)::BIGINT AS null_carrier_date,
  count(*) FILTER (WHERE order_delivered_customer_date IS NULL)::BIGINT AS null_delivered_date,
  count(*) FILTER (WHERE order_estimated_delivery_date IS NULL)::BIGINT AS null_estimated_date,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * count(*) FILTER (WHERE order_delivered_customer_date IS NULL)) * sign(count(*)) * ((2 * abs((100 * count(*) FILTER (WHERE order_delivered_customer_date IS NULL))::HUGEINT) * 100 + abs(count(*))) // (2 * abs(count(*)))) / 100.0 END)::DOUBLE AS pct_undelivered
FROM purchase_orders
