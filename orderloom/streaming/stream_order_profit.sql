SELECT doc_id AS salesorder_id, count(*) AS movement_count, cogs, gross_profit
FROM document_gross_profit
JOIN item_movement ON trx_no = doc_no AND invoice_detail_id IS NOT NULL
WHERE doc_type = 'order'
GROUP BY ALL
