SELECT count(*) FILTER (WHERE order_delivered_customer_date < order_carrier_delivery_date)::BIGINT AS impossible_carrier_timing
FROM purchase_orders
