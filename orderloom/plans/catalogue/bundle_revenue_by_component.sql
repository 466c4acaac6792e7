WITH revenues AS (
    SELECT item_id, sum(price::DECIMAL(38, 2) * qty_in_base - coalesce(disc_amount, 0)) AS earned
    FROM salesorder_detail
    SEMI JOIN sold_orders USING (salesorder_id)
    GROUP BY item_id
    HAVING earned IS NOT NULL
),
costed AS (
    SELECT c.item_id, item_id_bundle, greatest(qty::DOUBLE * average_cost, 0) AS cost
    FROM bundle_components c
    JOIN item ON item.item_id = item_id_bundle
),
weighed AS (
    SELECT *, IF(max(cost) OVER (PARTITION BY item_id) > 0, cost, 1) AS weight FROM costed
),
shares AS (
    SELECT
        item_id, item_id_bundle,
        sum(weight) / sum(sum(weight)) OVER (PARTITION BY item_id) AS share
    FROM weighed
    GROUP BY item_id, item_id_bundle
)
SELECT item_id, item_id_bundle, share, earned * share AS revenue
FROM shares
JOIN revenues USING (item_id)
