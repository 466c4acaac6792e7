WITH calendar AS (
    SELECT master_id AS location_id, DATE '2024-01-01' + unnest(range(366))::INT AS backlog_day
    FROM master_data
    WHERE kind = 'location'
),
spans AS (
    SELECT
        location_id,
        timezone('UTC', paid_date)::DATE AS opens,
        ifnull(timezone('UTC', least(ship_date, cancel_date))::DATE, 'infinity') AS closes,
        timezone('UTC', due_date)::DATE AS due
    FROM salesorder_header
    JOIN order_status_pivot USING (salesorder_id)
)
SELECT
    calendar.location_id,
    backlog_day,
    count(opens) AS open_count,
    count(*) FILTER (due <= backlog_day) AS overdue_count
FROM calendar
LEFT JOIN spans
    ON spans.location_id = calendar.location_id AND opens <= backlog_day AND backlog_day < closes
GROUP BY ALL
