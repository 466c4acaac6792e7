SELECT
    salesorder_detail_id,
    bom_composition_id,
    salesorder_id,
    item_id,
    item_id_bundle,
    IF(item.is_bundle, 1, 0) AS is_bundle,
    qty_in_base,
    qty::DECIMAL(38, 4) * qty_in_base AS qty_bundle,
    IF(item.is_bundle, qty_bundle, qty_in_base) AS sum_qty
FROM salesorder_detail
JOIN item USING (item_id)
LEFT JOIN bundle_components USING (item_id)
