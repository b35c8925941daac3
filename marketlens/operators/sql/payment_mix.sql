WITH p AS (SELECT * FROM order_payments),
g AS (
  SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
    sum((payment_value * 100)::HUGEINT) AS vc, sum(payment_installments) AS inst
  FROM p GROUP BY payment_type
)
SELECT payment_type, payments::BIGINT AS payments, orders::BIGINT AS orders, (CASE WHEN (100) = 0 THEN NULL ELSE sign(vc) * sign(100) * ((2 * abs((vc)::HUGEINT) * 100 + abs(100)) // (2 * abs(100))) / 100.0 END)::DOUBLE AS total_value,
  (CASE WHEN (sum(vc) OVER ()) = 0 THEN NULL ELSE sign(100 * vc) * sign(sum(vc) OVER ()) * ((2 * abs((100 * vc)::HUGEINT) * 100 + abs(sum(vc) OVER ())) // (2 * abs(sum(vc) OVER ()))) / 100.0 END)::DOUBLE AS pct_of_value, (CASE WHEN (payments * 100) = 0 THEN NULL ELSE sign(vc) * sign(payments * 100) * ((2 * abs((vc)::HUGEINT) * 100 + abs(payments * 100)) // (2 * abs(payments * 100))) / 100.0 END)::DOUBLE AS avg_payment_value,
  (CASE WHEN (payments) = 0 THEN NULL ELSE sign(inst) * sign(payments) * ((2 * abs((inst)::HUGEINT) * 100 + abs(payments)) // (2 * abs(payments))) / 100.0 END)::DOUBLE AS avg_installments
FROM g ORDER BY total_value DESC NULLS LAST, payment_type NULLS LAST
