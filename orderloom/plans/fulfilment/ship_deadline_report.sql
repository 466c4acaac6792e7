SELECT
    date_trunc('month', timezone('UTC', due_date))::DATE AS due_month,
    location_id,
    has_booking,
    count(*) FILTER (ship_date <= due_date) AS on_time_count,
    count(*) FILTER (ship_date > due_date) AS late_count,
    count(*) - count(ship_date) AS unshipped_count,
    avg((ship_date > due_date)::INT) AS late_share
FROM sold_orders
JOIN booking_flag USING (salesorder_id)
LEFT JOIN order_status_pivot USING (salesorder_id)
WHERE due_date IS NOT NULL
GROUP BY ALL
