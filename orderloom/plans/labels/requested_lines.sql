-- One row per sound print request, record and printable line, with all that a label may show.
SELECT
    request_id,
    h.* EXCLUDE (store_id, customer_name) RENAME (note AS raw_note, total_amount_mp AS raw_mp),
    line.* EXCLUDE (salesorder_id),
    goods.* EXCLUDE (item_id),
    unit_weight::DECIMAL(38, 2) * qty_in_base AS weight,
    terms.* EXCLUDE (salesorder_id),
    texts.* EXCLUDE (salesorder_id) RENAME (dropshipper AS reseller),
    sender.*,
    record.* EXCLUDE (request_id, salesorder_id) RENAME (district_code AS record_district),
    full_address,
    channel_name AS source_name,
    contact_name,
    is_dropshipper
FROM parsed_requests
JOIN salesorder_header h USING (salesorder_id)
JOIN order_address USING (salesorder_id)
JOIN order_payment_terms terms USING (salesorder_id)
JOIN order_label_text texts USING (salesorder_id)
JOIN salesorder_detail line USING (salesorder_id)
JOIN label_item_fields goods USING (item_id)
LEFT JOIN label_records record USING (request_id, salesorder_id)
LEFT JOIN channel_names USING (source)
LEFT JOIN contact USING (contact_id)
LEFT JOIN store_label_profile sender ON sender.store_id = h.store_id
WHERE flaw IS NULL
