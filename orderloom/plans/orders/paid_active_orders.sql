SELECT
    salesorder_id, salesorder_no, transaction_date, source, store_id, location_id, contact_id,
    grand_total
FROM sold_orders
