SELECT
    store_id,
    sale_month,
    row_number() OVER (
        PARTITION BY store_id, sale_month ORDER BY sum(n.net_sales) DESC, item_id
    )::INT AS sales_rank,
    item_id,
    item_code,
    sum(n.net_sales) AS net_sales,
    count(DISTINCT n.salesorder_id) AS order_count
FROM sold_orders
JOIN salesorder_detail USING (salesorder_id)
JOIN line_net_sales n USING (salesorder_detail_id)
JOIN item USING (item_id)
WHERE store_id IS NOT NULL AND sale_month IS NOT NULL AND n.net_sales IS NOT NULL
GROUP BY store_id, sale_month, item_id, item_code
QUALIFY sales_rank <= 10
