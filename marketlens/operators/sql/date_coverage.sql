SELECT min(order_purchase_timestamp)::DATE AS earliest_order, max(order_purchase_timestamp)::DATE AS latest_order,
  count(DISTINCT date_trunc('month', order_purchase_timestamp))::BIGINT AS months_covered
FROM purchase_orders
