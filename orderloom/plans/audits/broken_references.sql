WITH counts (ref_column, row_count, filled, matched) AS (
    SELECT 'salesorder_header.contact_id', count(*), count(contact_id),
        count(*) FILTER (contact_id IN (SELECT contact_id FROM contact))
    FROM salesorder_header
    UNION ALL
    SELECT 'salesorder_header.store_id', count(*), count(store_id),
        count(*) FILTER (store_id IN (SELECT master_id FROM master_data WHERE kind = 'store'))
    FROM salesorder_header
    UNION ALL
    SELECT 'salesorder_header.location_id', count(*), count(location_id),
        count(*) FILTER (location_id IN (SELECT master_id FROM master_data WHERE kind = 'location'))
    FROM salesorder_header
    UNION ALL
    SELECT 'salesorder_detail.salesorder_id', count(*), count(salesorder_id),
        count(*) FILTER (salesorder_id IN (SELECT salesorder_id FROM salesorder_header))
    FROM salesorder_detail
    UNION ALL
    SELECT 'salesorder_detail.item_id', count(*), count(item_id),
        count(*) FILTER (item_id IN (SELECT item_id FROM item))
    FROM salesorder_detail
    UNION ALL
    SELECT 'invoice_detail.invoice_id', count(*), count(invoice_id),
        count(*) FILTER (invoice_id IN (SELECT invoice_id FROM invoice_header))
    FROM invoice_detail
    UNION ALL
    SELECT 'invoice_detail.item_id', count(*), count(item_id),
        count(*) FILTER (item_id IN (SELECT item_id FROM item))
    FROM invoice_detail
    UNION ALL
    SELECT 'invoice_detail.salesorder_detail_id', count(*), count(salesorder_detail_id),
        count(*) FILTER (
            salesorder_detail_id IN (SELECT salesorder_detail_id FROM salesorder_detail)
        )
    FROM invoice_detail
    UNION ALL
    SELECT 'picklist_detail.salesorder_detail_id', count(*), count(salesorder_detail_id),
        count(*) FILTER (
            salesorder_detail_id IN (SELECT salesorder_detail_id FROM salesorder_detail)
        )
    FROM picklist_detail
    UNION ALL
    SELECT 'picklist_detail.bin_id', count(*), count(bin_id),
        count(*) FILTER (bin_id IN (SELECT master_id FROM master_data WHERE kind = 'bin'))
    FROM picklist_detail
    UNION ALL
    SELECT 'item.item_group_id', count(*), count(item_group_id),
        count(*) FILTER (
            item_group_id IN (SELECT master_id FROM master_data WHERE kind = 'item_group')
        )
    FROM item
    UNION ALL
    SELECT 'bom_composition.item_id', count(*), count(item_id),
        count(*) FILTER (item_id IN (SELECT item_id FROM item))
    FROM bom_composition
)
SELECT ref_column, row_count, row_count - filled AS null_count, filled - matched AS dangling_count
FROM counts
