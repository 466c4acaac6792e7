WITH sold AS (
    SELECT * FROM salesorder_detail SEMI JOIN sold_orders USING (salesorder_id)
),
billed AS (
    SELECT salesorder_detail_id, sum(qty_in_base) AS qty, count(*) AS lines
    FROM invoice_detail
    WHERE salesorder_detail_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    salesorder_detail_id,
    ifnull(qty_in_base, 0)::DECIMAL(38, 4) AS ordered_qty,
    ifnull(qty, 0) AS billed_qty,
    ifnull(lines, 0) AS invoice_line_count,
    CASE
        WHEN salesorder_id IS NULL THEN 'not_sold'
        WHEN lines IS NULL THEN 'not_billed'
        WHEN billed_qty < ordered_qty THEN 'under'
        WHEN billed_qty > ordered_qty THEN 'over'
    END AS finding
FROM sold
FULL JOIN billed USING (salesorder_detail_id)
WHERE finding IS NOT NULL
