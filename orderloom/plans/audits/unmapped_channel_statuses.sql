SELECT
    h.source,
    h.channel_status,
    count(*) AS order_count,
    count(sold.salesorder_id) AS sold_count,
    ifnull(sum(sold.grand_total), 0) AS sold_total,
    max(h.transaction_date) AS last_date
FROM salesorder_header h
JOIN channel_status_lookup USING (salesorder_id)
LEFT JOIN paid_active_orders sold ON sold.salesorder_id = h.salesorder_id
WHERE h.channel_status IS NOT NULL AND internal_status IS NULL
GROUP BY ALL
