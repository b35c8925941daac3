WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status = 'delivered'),
f AS (
  SELECT epoch_us(order_carrier_delivery_date) - epoch_us(order_purchase_timestamp) AS p,
    epoch_us(order_delivered_customer_date) - epoch_us(order_carrier_delivery_date) AS c,
    (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) AS t
  FROM o
),
a AS (SELECT sum(p) AS ps, count(p) AS pn, sum(c) AS cs, count(c) AS cn, sum(t) AS ts, count(t) AS tn FROM f)
SELECT (CASE WHEN (pn * 86400000000) = 0 THEN NULL ELSE sign(ps) * sign(pn * 86400000000) * ((2 * abs((ps)::HUGEINT) * 10 + abs(pn * 86400000000)) // (2 * abs(pn * 86400000000))) / 10.0 END)::DOUBLE AS avg_seller_processing_days,
  (CASE WHEN (cn * 86400000000) = 0 THEN NULL ELSE sign(cs) * sign(cn * 86400000000) * ((2 * abs((cs)::HUGEINT) * 10 + abs(cn * 86400000000)) // (2 * abs(cn * 86400000000))) / 10.0 END)::DOUBLE AS avg_carrier_transit_days,
  (CASE WHEN (tn * 86400000000) = 0 THEN NULL ELSE sign(ts) * sign(tn * 86400000000) * ((2 * abs((ts)::HUGEINT) * 10 + abs(tn * 86400000000)) // (2 * abs(tn * 86400000000))) / 10.0 END)::DOUBLE AS avg_total_lead_time_days,
  (CASE WHEN pn > 0 THEN (CASE WHEN (pn * ts) = 0 THEN NULL ELSE sign(100 * ps * tn) * sign(pn * ts) * ((2 * abs((100 * ps * tn)::HUGEINT) * 10 + abs(pn * ts)) // (2 * abs(pn * ts))) / 10.0 END) END)::DOUBLE AS pct_time_in_seller_hands
FROM a
