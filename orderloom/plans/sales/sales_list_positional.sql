SELECT * FROM sales_list_orders
UNION ALL
SELECT r.* EXCLUDE (doc_type, doc_id) REPLACE (
    p.finish_pack_date AS finish_pack_date,
    p.paid_date AS paid_date,
    p.rts_date AS rts_date,
    p.start_pick_date AS start_pick_date,
    r.is_bundle AS item_code,
    r.item_code_bundle AS item_name,
    r.item_name_bundle AS is_bundle,
    r.item_code AS item_code_bundle,
    r.item_name AS item_name_bundle
)
FROM sales_list_by_document r
LEFT JOIN order_status_pivot p ON p.salesorder_id = r.doc_id
WHERE doc_type = 'invoice'
