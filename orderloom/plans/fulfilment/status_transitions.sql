WITH events AS (
    SELECT DISTINCT salesorder_id, action_id, epoch_us(created_date) AS micros
    FROM salesorder_status
    WHERE action_id IS NOT NULL AND created_date IS NOT NULL
),
steps AS (
    SELECT
        salesorder_id,
        action_id AS from_action,
        lead(action_id) OVER history AS to_action,
        lead(micros) OVER history - micros AS gap
    FROM events
    WINDOW history AS (PARTITION BY salesorder_id ORDER BY micros, action_id)
)
SELECT
    from_action,
    to_action,
    count(*) AS transition_count,
    count(DISTINCT salesorder_id) AS order_count,
    avg(gap) / 1e6 AS mean_seconds
FROM steps
WHERE to_action IS NOT NULL
GROUP BY ALL
