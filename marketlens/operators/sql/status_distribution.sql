SELECT order_status, count(*)::BIGINT AS order_count,
  (CASE WHEN (sum(count(*)) OVER ()) = 0 THEN NULL ELSE sign(100 * count(*)) * sign(sum(count(*)) OVER ()) * ((2 * abs((100 * count(*))::HUGEINT) * 100 + abs(sum(count(*)) OVER ())) // (2 * abs(sum(count(*)) OVER ()))) / 100.0 END)::DOUBLE AS pct_of_total
FROM purchase_orders GROUP BY order_status ORDER BY order_count DESC, order_status NULLS LAST
