SELECT trx_no, -sum(amount) AS cogs
FROM item_movement
WHERE invoice_detail_id IS NOT NULL
GROUP BY ALL
