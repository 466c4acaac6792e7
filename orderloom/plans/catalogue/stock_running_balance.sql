SELECT
    item_movement_id,
    item_id,
    sum(coalesce(qty, 0)) OVER card AS balance_qty,
    sum(coalesce(amount, 0)) OVER card AS balance_amount
FROM item_movement
WHERE item_id IS NOT NULL
WINDOW card AS (PARTITION BY item_id ORDER BY created_date NULLS FIRST, item_movement_id)
