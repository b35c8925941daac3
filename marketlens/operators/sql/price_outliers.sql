WITH s AS (SELECT avg(price::DOUBLE) AS m, stddev_samp(price::DOUBLE) AS sd FROM order_items WHERE price > 0)
SELECT count(*)::BIGINT AS outlier_items, min(price) AS min_outlier_price, max(price) AS max_outlier_price
FROM order_items, s WHERE price::DOUBLE > m + 3 * sd OR price::DOUBLE < m - 3 * sd
