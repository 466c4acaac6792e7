SELECT salesorder_id, salesorder_no, transaction_date, source, location_id
FROM sold_orders
WHERE transaction_date BETWEEN '2024-01-01 00:00:00+00' AND '2024-12-31 00:00:00+00'
    AND location_id IN (SELECT master_id FROM master_data WHERE kind = 'location')
    AND (source IS DISTINCT FROM 64 OR sale_day >= DATE '2024-12-31' - 90)
