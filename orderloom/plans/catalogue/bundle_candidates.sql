WITH baskets AS (
    SELECT DISTINCT salesorder_id, item_id
    FROM salesorder_detail
    JOIN item USING (item_id)
    SEMI JOIN sold_orders USING (salesorder_id)
    WHERE is_bundle IS NOT true
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS own_count FROM baskets
),
bundled AS (
    SELECT DISTINCT a.item_id_bundle AS item_a, b.item_id_bundle AS item_b, true AS is_bundled
    FROM bundle_components a
    JOIN bundle_components b USING (item_id)
),
pairs AS (
    SELECT
        a.item_id AS item_a, b.item_id AS item_b, a.own_count * b.own_count AS by_chance,
        count(*) AS pair_count
    FROM members a
    JOIN members b ON a.salesorder_id = b.salesorder_id AND a.item_id < b.item_id
    GROUP BY ALL
)
SELECT
    item_a,
    item_b,
    pair_count,
    pair_count * (SELECT count(DISTINCT salesorder_id) FROM baskets) / by_chance AS lift,
    is_bundled IS NOT NULL AS already_bundled
FROM pairs
LEFT JOIN bundled USING (item_a, item_b)
WHERE pair_count >= 3
