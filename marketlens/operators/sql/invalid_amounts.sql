SELECT count(*) FILTER (WHERE price = 0)::BIGINT AS zero_price_items,
  count(*) FILTER (WHERE price < 0)::BIGINT AS negative_price_items,
  count(*) FILTER (WHERE freight_value < 0)::BIGINT AS negative_freight_items
FROM order_items
