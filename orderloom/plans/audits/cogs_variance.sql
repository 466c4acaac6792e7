SELECT
    salesorder_id,
    cogs AS ledger_cost,
    sum(line_cost) AS expected_cost,
    count(line_id) - count(line_cost) AS uncosted_count,
    cogs - sum(line_cost) AS variance
FROM sold_orders
LEFT JOIN cogs_by_transaction ON trx_no = salesorder_no
LEFT JOIN salesorder_detail USING (salesorder_id)
LEFT JOIN average_cost_by_line ON doc_type = 'order' AND line_id = salesorder_detail_id
GROUP BY salesorder_id, cogs
