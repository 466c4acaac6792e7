SELECT
    salesorder_id,
    invoice_id,
    (epoch_us(i.transaction_date) - epoch_us(o.transaction_date)) / 3.6e9 AS hours_to_invoice
FROM salesorder_header o
LEFT JOIN invoice_header i
    ON ref_no = salesorder_no
    AND i.transaction_date BETWEEN o.transaction_date AND o.transaction_date + INTERVAL 168 HOUR
WHERE o.transaction_date IS NOT NULL
