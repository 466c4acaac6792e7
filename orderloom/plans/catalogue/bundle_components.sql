SELECT
    entry.bom_composition_id,
    whole.item_id,
    whole.item_code,
    whole.item_name,
    piece.item_id AS item_id_bundle,
    piece.item_code AS item_code_bundle,
    piece.item_name AS item_name_bundle,
    v.variant AS variant_bundle,
    entry.qty
FROM bom_composition entry
JOIN item whole ON whole.item_id = entry.bundle_item_id AND whole.is_bundle
JOIN item piece ON piece.item_id = entry.item_id AND piece.item_code IS NOT NULL
JOIN item_variants v ON v.item_id = piece.item_id
