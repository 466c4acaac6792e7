WITH cards AS (
    SELECT
        *,
        sum(ifnull(qty, 0)) OVER shelf AS balance,
        ifnull(sum(qty) OVER (shelf ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening
    FROM item_movement
    WHERE item_id IS NOT NULL
    WINDOW shelf AS (
        PARTITION BY location_id, item_id ORDER BY created_date NULLS FIRST, item_movement_id
    )
)
SELECT
    location_id,
    item_id,
    count(*) FILTER (balance < 0 AND opening >= 0) AS shortfall_count,
    min(created_date) FILTER (balance < 0 AND balance <> opening) AS first_short_date,
    min(balance) AS lowest_qty,
    sum(qty) AS closing_qty
FROM cards
GROUP BY ALL
HAVING lowest_qty < 0
