WITH RECURSIVE chains (item_id, reached, qty, depth) AS (
    SELECT item_id, item_id_bundle, coalesce(qty, 0)::DOUBLE, 1
    FROM bundle_components
    ANTI JOIN bundle_cycles USING (item_id)
    UNION ALL
    SELECT chains.item_id, link.item_id_bundle, chains.qty * coalesce(link.qty, 0), depth + 1
    FROM chains
    JOIN bundle_components link ON link.item_id = chains.reached
)
SELECT
    item_id, reached AS leaf_item_id, sum(qty) AS qty, count(*) AS path_count,
    max(depth) AS max_depth
FROM chains
WHERE reached NOT IN (SELECT item_id FROM bundle_components)
GROUP BY ALL
