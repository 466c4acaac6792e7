WITH events AS (
    SELECT DISTINCT salesorder_id, action_id, created_date AS happened
    FROM salesorder_status
    WHERE action_id IN ('600', '800', '999') AND created_date IS NOT NULL
)
SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', happened))) AS hour_start,
    location_id,
    count(*) FILTER (action_id = '600') AS picked_count,
    count(*) FILTER (action_id = '800') AS packed_count,
    count(*) FILTER (action_id = '999') AS shipped_count
FROM events
LEFT JOIN salesorder_header USING (salesorder_id)
GROUP BY ALL
