WITH RECURSIVE cards AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY item_id ORDER BY created_date NULLS FIRST, item_movement_id)
            AS place
    FROM item_movement
    WHERE item_id IS NOT NULL AND qty IS NOT NULL
),
walk AS (
    SELECT DISTINCT
        item_id, 0::BIGINT AS place, 0::DECIMAL(38, 4) AS stock, NULL::DOUBLE AS cost,
        0::DOUBLE AS issued, 0::DECIMAL(38, 4) AS booked
    FROM cards
    UNION ALL
    SELECT
        w.item_id, c.place, stock + qty,
        CASE
            WHEN (qty > 0 AND amount > 0 AND invoice_detail_id IS NULL) IS NOT TRUE THEN cost
            WHEN stock <= 0 OR cost IS NULL THEN amount / qty
            ELSE (stock * cost + amount) / (stock + qty)
        END,
        issued + IF(qty < 0 AND cost IS NOT NULL, -qty * cost, 0),
        booked - IF(qty < 0 AND cost IS NOT NULL, ifnull(amount, 0), 0)
    FROM walk w
    JOIN cards c ON c.item_id = w.item_id AND c.place = w.place + 1
)
SELECT
    item_id, stock AS stock_qty, cost AS average_cost, kept.average_cost AS stored_cost,
    issued AS issued_cost, booked AS booked_cost
FROM walk
LEFT JOIN item_qty_cogs kept USING (item_id)
QUALIFY place = max(place) OVER (PARTITION BY item_id)
