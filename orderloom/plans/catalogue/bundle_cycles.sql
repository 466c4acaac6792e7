WITH RECURSIVE reach (item_id, reached) AS (
    SELECT item_id, item_id_bundle FROM bundle_components
    UNION
    SELECT reach.item_id, link.item_id_bundle
    FROM reach
    JOIN bundle_components link ON link.item_id = reach.reached
)
SELECT item_id, bool_or(item_id = reached) AS on_cycle, min(reached) AS cycle_item_id
FROM reach
WHERE reached IN (SELECT item_id FROM reach WHERE item_id = reached)
GROUP BY item_id
