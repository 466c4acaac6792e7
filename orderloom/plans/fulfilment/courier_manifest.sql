SELECT
    timezone('UTC', rts_date)::DATE AS rts_day,
    location_id,
    lower(shipper) AS shipper,
    coalesce(tracking_number, tracking_no, ticket_no) AS tracking,
    count(DISTINCT salesorder_id) AS order_count,
    count(*) AS line_count,
    coalesce(sum(unit_weight::DECIMAL(38, 2) * qty_in_base), 0) AS berat,
    count(*) FILTER (unit_weight IS NULL OR qty_in_base IS NULL) AS unweighed_count
FROM sold_orders
JOIN order_status_pivot USING (salesorder_id)
JOIN salesorder_detail USING (salesorder_id)
LEFT JOIN label_item_fields USING (item_id)
WHERE rts_date IS NOT NULL AND tracking <> ''
GROUP BY ALL
