WITH pick_dates AS (
    SELECT picklist_id AS picked_in, max(picklist_date) AS pick_date
    FROM picklist_detail
    GROUP BY ALL
),
merged AS (
    SELECT
        request_id, order_no,
        -- the item and its parcel
        item_code, item_id, item_name, variant, rack_no, picklist_no, shipper,
        r.qty_in_base AS line_qty,
        coalesce(tracking_number, tracking_no, ticket_no) AS tracking,
        ifnull(district_cd, concat_ws('- ', city_code, record_district)) AS district_code,
        -- the record, ignoring case
        lower(masked_customer_name) AS name_key, lower(masked_customer_phone) AS phone_key,
        lower(logo_dropoff) AS logo_key,
        -- the order
        transaction_date, created_date, due_date, source, source_name, username, raw_note AS note,
        sub_total, shipping_cost, insurance_cost, district_cd, sort_code, destination_code,
        store_id, type_shipping, full_address, pick_date, total_bundle AS total,
        total_amount_mp_bundle AS total_amount_mp,
        buyer_shipping_cost_bundle AS buyer_shipping_cost, dropshipper_bundle AS dropshipper,
        grand_total, raw_mp, r.buyer_shipping_cost AS raw_shipping, contact_name, is_dropshipper,
        reseller,
        -- its store
        store_name, ifnull(brand, 'other') AS logo_store,
        min(masked_customer_name) AS customer_name,
        min(masked_customer_phone) AS phone,
        min(logo_dropoff) AS logo_shipper,
        sum(r.qty_in_base) AS qty_in_base,
        sum(weight) AS berat
    FROM requested_lines r
    LEFT JOIN pick_by_order USING (salesorder_id)
    LEFT JOIN pick_dates USING (picked_in)
    GROUP BY ALL
),
sortable AS (
    -- The columns in the order above, ascending with nulls first.
    SELECT *, row(unpack(create_sort_key(COLUMNS(*), 'ASC NULLS FIRST'))) AS print_order
    FROM merged
),
numbered AS (
    SELECT
        * EXCLUDE (
            line_qty, name_key, phone_key, logo_key, destination_code, grand_total, raw_mp,
            raw_shipping, contact_name, is_dropshipper, reseller, print_order
        ),
        row_number() OVER (PARTITION BY request_id, order_no ORDER BY print_order) AS row_number
    FROM sortable
)
SELECT
    n.* EXCLUDE (item_id),
    IF(row_number() OVER same_code = 1, qty_in_base, NULL) AS qty_in_base_master,
    IF(row_number() OVER same_code = 1, berat, NULL) AS berat_master,
    item_code_bundle,
    item_name_bundle,
    variant_bundle,
    qty_in_base * qty AS qty_bundle,
    IF(item.is_bundle, 1, 0) AS is_bundle,
    IF(item.is_bundle, qty_bundle, qty_in_base::DECIMAL(38, 8)) AS sum_qty
FROM numbered n
JOIN item USING (item_id)
LEFT JOIN bundle_components USING (item_id)
WINDOW same_code AS (
    PARTITION BY request_id, order_no, n.item_code ORDER BY n.row_number, bom_composition_id
)
