WITH items AS (
    SELECT
        item_id,
        sum(price::DECIMAL(38, 2) * qty_in_base - coalesce(disc_amount, 0)) AS revenue,
        revenue - sum(average_cost::DECIMAL(38, 2) * qty_in_base) AS margin
    FROM salesorder_detail
    JOIN item USING (item_id)
    SEMI JOIN sold_orders USING (salesorder_id)
    WHERE price IS NOT NULL AND qty_in_base IS NOT NULL
    GROUP BY item_id
)
SELECT
    item_id,
    revenue,
    margin,
    row_number() OVER best_first AS revenue_rank,
    CASE
        WHEN revenue <= 0 THEN 'C'
        WHEN sum(revenue) OVER best_first - revenue < 0.80 * sum(greatest(revenue, 0)) OVER ()
            THEN 'A'
        WHEN sum(revenue) OVER best_first - revenue < 0.95 * sum(greatest(revenue, 0)) OVER ()
            THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM items
WINDOW best_first AS (ORDER BY revenue DESC, item_id)
