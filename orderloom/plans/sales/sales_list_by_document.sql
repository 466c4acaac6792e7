-- The rows of the sales list, each with the document that it comes from.
WITH sold AS (
    SELECT 'order' AS doc_type, salesorder_id AS doc_id, line.*
    FROM salesorder_detail line
    JOIN reportable_orders USING (salesorder_id)
    LEFT JOIN invoice_header ON ref_no = salesorder_no
    UNION ALL BY NAME
    SELECT 'invoice' AS doc_type, invoice_id AS doc_id, line.*
    FROM invoice_detail line
    JOIN invoice_header USING (invoice_id)
    JOIN master_data ON kind = 'location' AND master_id = location_id
    WHERE salesorder_detail_id IS NULL
        AND transaction_date BETWEEN '2024-01-01 00:00:00+00' AND '2024-12-31 00:00:00+00'
),
repeated AS (
    SELECT
        *,
        (price::DECIMAL(30, 2) * qty_in_base * 1000000)::HUGEINT AS gross,
        nullif(sum(gross) OVER (PARTITION BY doc_type, doc_no), 0) AS whole
    FROM sold
    JOIN sales_documents USING (doc_type, doc_id)
    JOIN item USING (item_id)
    JOIN item_variants USING (item_id)
    LEFT JOIN (SELECT item_id, item_code_bundle, item_name_bundle FROM bundle_components)
        USING (item_id)
),
fractions AS (
    SELECT
        *,
        gross / whole AS share,
        (gross + ((tax_amount::DECIMAL(30, 2) - disc_amount) * 1000000)::HUGEINT) * whole
            + gross * (net_fees * 1000000)::HUGEINT AS numerator
    FROM repeated
)
SELECT
    doc_type, doc_id, transaction_date, r.doc_no,
    finish_pack_date, paid_date, rts_date, start_pick_date,
    (SELECT name FROM master_data WHERE kind = 'store' AND master_id = store_id) AS store_name,
    (SELECT name FROM master_data WHERE kind = 'location' AND master_id = location_id)
        AS location_name,
    channel_names.channel_name, status_mp, wms_status,
    ifnull(customer_name, contact_name) AS customer_name,
    email, item_code, item_name,
    IF(is_bundle, 'Ya', 'Tidak') AS is_bundle,
    item_code_bundle, item_name_bundle, variant,
    ifnull(price::DECIMAL(38, 0), 0) AS price,
    ifnull(qty_in_base::DECIMAL(38, 0), 0) AS qty,
    ifnull(disc_amount::DECIMAL(38, 0), 0) AS disc_amount,
    ifnull(tax_amount::DECIMAL(38, 0), 0) AS tax_amount,
    sub_total,
    service_fee * share AS service_fee,
    add_fee * share AS add_fee,
    shipping_cost * share AS shipping_cost,
    insurance_cost * share AS insurance_cost,
    round(r.price::DECIMAL(38, 2) * qty_in_base - ifnull(r.disc_amount, 0)) AS line_total,
    cogs,
    (sign(numerator) * sign(whole) * ((abs(numerator) // abs(whole) + 5000) // 10000))
        ::DECIMAL(36, 0) * 0.01 AS net_sales,
    gross_profit, s_address, s_city
FROM fractions r
JOIN document_gross_profit USING (doc_type, doc_id)
LEFT JOIN channel_names USING (source)
LEFT JOIN contact USING (contact_id)
LEFT JOIN order_status_pivot USING (salesorder_id)
LEFT JOIN channel_status_lookup USING (salesorder_id)
