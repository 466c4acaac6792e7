SELECT
    doc_type,
    doc_id,
    doc_no,
    round(c.cogs, 2) AS cogs,
    add_fee - add_disc + sub_total - total_disc - c.cogs AS gross_profit
FROM sales_documents
LEFT JOIN cogs_by_transaction c ON trx_no = doc_no
