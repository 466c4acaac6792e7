SELECT
    sale_day,
    source,
    store_id,
    channel_name,
    count(DISTINCT o.salesorder_id) AS order_count,
    count(DISTINCT o.salesorder_id) FILTER (booking_no <> '') AS booked_count,
    count(salesorder_detail_id) AS line_count,
    coalesce(sum(qty_in_base), 0) AS qty,
    coalesce(sum(n.net_sales), 0) AS net_sales,
    count(salesorder_detail_id) - count(n.net_sales) AS unpriced_count
FROM sold_orders o
LEFT JOIN salesorder_detail USING (salesorder_id)
LEFT JOIN line_net_sales n USING (salesorder_detail_id)
GROUP BY ALL
