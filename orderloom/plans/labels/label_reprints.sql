SELECT
    salesorder_id,
    count(DISTINCT request_id) AS request_count,
    min(requested_at) AS first_requested_at,
    max(requested_at) AS last_requested_at,
    count(DISTINCT lower(shipping_service)) AS service_count,
    count(DISTINCT request_id) FILTER (requested_at > ship_date) AS after_ship_count
FROM label_request
LEFT JOIN label_records USING (request_id, salesorder_id)
LEFT JOIN order_status_pivot USING (salesorder_id)
GROUP BY salesorder_id
HAVING request_count > 1
