WITH needs AS (
    SELECT item_id, item_id_bundle, (sum(qty) * 10000)::HUGEINT AS need
    FROM bundle_components
    GROUP BY ALL
    HAVING need > 0
),
stocks AS (
    SELECT item_id AS item_id_bundle, location_id, (sum(qty) * 10000)::HUGEINT AS stock
    FROM item_movement
    GROUP BY ALL
),
allowed AS (
    SELECT location_id, item_id, item_id_bundle, greatest(stock, 0) // need AS allows
    FROM needs
    CROSS JOIN (SELECT master_id AS location_id FROM master_data WHERE kind = 'location')
    LEFT JOIN stocks USING (item_id_bundle, location_id)
)
SELECT
    location_id, item_id,
    min(allows)::DECIMAL(38, 0) AS available_qty,
    first(item_id_bundle ORDER BY allows, item_id_bundle) AS limiting_item_id,
    count(*) FILTER (allows = 0) AS short_count
FROM allowed
GROUP BY ALL
