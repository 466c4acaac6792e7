SELECT
    (3 - grouping(sale_month) - grouping(source) - grouping(store_id))::INT AS group_level,
    sale_month,
    source,
    store_id,
    count(*) AS order_count,
    count(*) - count(p.gross_profit) AS no_profit_count,
    sum(sub_total) AS sub_total,
    sum(cogs) AS cogs,
    sum(p.gross_profit) AS gross_profit
FROM sold_orders
JOIN document_gross_profit p ON doc_type = 'order' AND doc_id = salesorder_id
GROUP BY ROLLUP (sale_month, source, store_id)
HAVING count(*) > 0
