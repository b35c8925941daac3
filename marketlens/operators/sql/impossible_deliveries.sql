SELECT count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp)::BIGINT AS impossible_deliveries
FROM purchase_orders
