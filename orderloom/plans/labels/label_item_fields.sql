SELECT
    item_id, item_code, item_name, variant, rack_no,
    ifnull(item.package_weight, master_data.package_weight) AS unit_weight
FROM item
JOIN item_variants USING (item_id)
JOIN master_data ON kind = 'item_group' AND master_id = item_group_id
