SELECT
    sale_day,
    location_id,
    coalesce(item_id_bundle, e.item_id) AS item_id,
    coalesce(sum(qty_in_base) FILTER (bom_composition_id IS NULL), 0) AS direct_qty,
    coalesce(sum(qty_bundle), 0) AS bundle_qty,
    count(DISTINCT salesorder_id) AS order_count
FROM bundle_expand e
JOIN sold_orders USING (salesorder_id)
GROUP BY ALL
