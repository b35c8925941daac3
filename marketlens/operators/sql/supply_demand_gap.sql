WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
pay AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
d AS (
  SELECT o.*, c.customer_unique_id, c.customer_city, c.customer_state, pay.paid, (pay.paid * 100)::HUGEINT AS paid_c
  FROM o JOIN customers c ON c.customer_id = o.customer_id JOIN pay ON pay.order_id = o.order_id
),
dem AS (SELECT customer_state AS state, count(*) AS demand_orders, sum(paid) AS demand_revenue FROM d GROUP BY 1),
i AS (SELECT DISTINCT * FROM order_items),
sr AS (SELECT s.seller_state, i.* FROM i JOIN sellers s ON s.seller_id = i.seller_id),
sup AS (
  SELECT seller_state AS state, count(DISTINCT seller_id) AS local_sellers, count(DISTINCT order_id) AS lfo,
    sum(price + freight_value) AS srev
  FROM sr GROUP BY 1
),
j AS (
  SELECT coalesce(dem.state, sup.state) AS state, dem.demand_orders, dem.demand_revenue, coalesce(sup.local_sellers, 0) AS ls,
    sup.lfo, coalesce(sup.srev, 0) AS srev
  FROM dem FULL OUTER JOIN sup ON dem.state = sup.state
)
SELECT state, coalesce(demand_orders, 0)::BIGINT AS demand_orders, coalesce(demand_revenue, 0)::DOUBLE AS demand_revenue,
  ls::BIGINT AS local_sellers, coalesce(lfo, 0)::BIGINT AS locally_fulfilled_orders, srev::DOUBLE AS local_supply_revenue,
  (CASE WHEN (ls) = 0 THEN NULL ELSE sign(coalesce(demand_orders, 0)) * sign(ls) * ((2 * abs((coalesce(demand_orders, 0))::HUGEINT) * 10 + abs(ls)) // (2 * abs(ls))) / 10.0 END)::DOUBLE AS orders_per_local_seller,
  CASE WHEN ls = 0 THEN 'No Local Supply' WHEN demand_revenue > 2 * srev THEN 'High Import Dependency'
       WHEN demand_revenue < 0.5 * srev THEN 'Net Exporter' ELSE 'Balanced' END AS supply_demand_classification
FROM j ORDER BY demand_revenue DESC, state NULLS LAST
