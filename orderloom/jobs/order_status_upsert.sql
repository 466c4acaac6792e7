SELECT p.*, count(*) AS log_rows, max(logged_at) AS last_logged_at
FROM order_status_pivot p
JOIN salesorder_status USING (salesorder_id)
GROUP BY ALL
