WITH sold AS (
    SELECT product_id, coalesce(sum(price), 0)::DECIMAL(38, 2) AS revenue
    FROM (SELECT DISTINCT * FROM order_items)
    WHERE product_id IS NOT NULL
        AND order_id IN (SELECT order_id FROM purchase_orders WHERE order_status NOT IN ('canceled', 'unavailable'))
    GROUP BY product_id
),
ranked AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(revenue) OVER (w ROWS UNBOUNDED PRECEDING) AS reached,
        sum(revenue) OVER () AS total
    FROM sold
    WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue::DOUBLE AS revenue, revenue_rank,
    CASE WHEN total <> 0 THEN 100 * reached::DOUBLE / total::DOUBLE END AS cumulative_pct,
    CASE WHEN 100 * (reached - revenue) < 80 * total THEN 'A' WHEN 100 * (reached - revenue) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
ORDER BY revenue_rank
