WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
l AS (SELECT (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) AS lead FROM o),
b AS (
  SELECT CASE WHEN lead <= 3 * 86400000000 THEN '0-3 days' WHEN lead <= 7 * 86400000000 THEN '4-7 days' WHEN lead <= 14 * 86400000000 THEN '8-14 days'
              WHEN lead <= 21 * 86400000000 THEN '15-21 days' WHEN lead <= 30 * 86400000000 THEN '22-30 days' ELSE '30+ days' END AS lead_time_bucket,
         CASE WHEN lead <= 3 * 86400000000 THEN 0 WHEN lead <= 7 * 86400000000 THEN 1 WHEN lead <= 14 * 86400000000 THEN 2
              WHEN lead <= 21 * 86400000000 THEN 3 WHEN lead <= 30 * 86400000000 THEN 4 ELSE 5 END AS pos
  FROM l
)
SELECT lead_time_bucket, count(*)::BIGINT AS order_count,
  (CASE WHEN (sum(count(*)) OVER ()) = 0 THEN NULL ELSE sign(100 * count(*)) * sign(sum(count(*)) OVER ()) * ((2 * abs((100 * count(*))::HUGEINT) * 100 + abs(sum(count(*)) OVER ())) // (2 * abs(sum(count(*)) OVER ()))) / 100.0 END)::DOUBLE AS pct_of_delivered
FROM b GROUP BY lead_time_bucket, pos ORDER BY pos
