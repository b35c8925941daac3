SELECT count(*)::BIGINT AS total_products,
  count(*) FILTER (WHERE product_category_name IS NULL)::BIGINT AS null_category,
  count(*) FILTER (WHERE product_weight_g IS NULL)::BIGINT AS null_weight,
  count(*) FILTER (WHERE product_length_cm IS NULL)::BIGINT AS null_dimensions
FROM products
