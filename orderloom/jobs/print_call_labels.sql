-- reads call_requests as label_request
SELECT * RENAME (request_id AS call_id) FROM shipping_label
