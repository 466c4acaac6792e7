WITH merged AS (
    SELECT
        request_id, order_no,
        -- the item and where it is picked
        item_code, item_name, variant, rack_no, picklist_no, pick_date, bin_final_code, shipper,
        ifnull(tracking_no, ticket_no) AS tracking,
        -- the record, ignoring case
        lower(masked_customer_name) AS name_key, lower(masked_customer_phone) AS phone_key,
        lower(logo_delivery) AS logo_key, lower(r.shipping_service) AS service_key,
        ifnull(is_instant, 0) AS is_instant,
        -- the order
        transaction_date, created_date, due_date, source, source_name, username, raw_note, note,
        sub_total, shipping_cost, insurance_cost, district_cd, sort_code, destination_code,
        store_id, type_shipping, full_address, buyer_shipping_cost, zone_name, zone_id,
        return_zone_id, shipping_subdistrict, cod_check, pick_code, total, total_amount_mp,
        reseller, shipping_area, shipping_city,
        -- its store
        store_name, logo_store, store_phone, store_address, ifnull(store_logo, '') AS store_logo,
        min(masked_customer_name) AS customer_name,
        min(masked_customer_phone) AS phone,
        min(logo_delivery) AS logo_shipper,
        min(r.shipping_service) AS shipping_service,
        sum(qty_in_base) AS qty_in_base,
        sum(weight) AS berat
    FROM requested_lines r
    LEFT JOIN pick_by_line USING (salesorder_detail_id)
    GROUP BY ALL
),
sortable AS (
    -- The columns in the order above, ascending with nulls first.
    SELECT *, row(unpack(create_sort_key(COLUMNS(*), 'ASC NULLS FIRST'))) AS print_order
    FROM merged
)
SELECT
    * EXCLUDE (
        name_key, phone_key, logo_key, service_key, raw_note, destination_code, cod_check,
        print_order
    ) RENAME (
        reseller AS dropshipper, shipping_area AS shipping_areaa, shipping_city AS shipping_cityy
    ),
    ifnull(district_cd, '') AS district_code,
    IF(cod_check, 'Yes', 'No') AS is_cod_check,
    row_number() OVER (PARTITION BY request_id, order_no ORDER BY print_order) AS row_number
FROM sortable
