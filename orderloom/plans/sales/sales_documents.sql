-- Orders and invoices in one shape. net_fees is what the header adds to its lines.
WITH both_kinds AS (
    SELECT 'order' AS doc_type, salesorder_id AS doc_id, salesorder_no AS doc_no, *
    FROM salesorder_header
    UNION ALL BY NAME
    SELECT 'invoice' AS doc_type, invoice_id AS doc_id, invoice_no AS doc_no, *
    FROM invoice_header
),
zeroed AS (
    SELECT
        doc_type, doc_id, doc_no, transaction_date, source, store_id, contact_id, location_id,
        customer_name, wms_status, sub_total, total_disc,
        ifnull(
            COLUMNS(['add_disc', 'service_fee', 'add_fee', 'shipping_cost', 'insurance_cost']), 0
        )::DECIMAL(30, 2) AS '\0'
    FROM both_kinds
)
SELECT *, add_fee + shipping_cost + insurance_cost - service_fee - add_disc AS net_fees
FROM zeroed
