WITH lines AS (
    SELECT 'order' AS doc_type, salesorder_detail_id AS line_id, item_id, qty_in_base
    FROM salesorder_detail
    UNION ALL
    SELECT 'invoice', invoice_detail_id, item_id, qty_in_base FROM invoice_detail
)
SELECT doc_type, line_id, item_id, average_cost::DECIMAL(38, 2) * qty_in_base AS line_cost
FROM lines
LEFT JOIN item USING (item_id)
