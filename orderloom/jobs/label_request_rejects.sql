SELECT request_id, salesorder_id, ifnull(flaw, 'unknown_order') AS reason, label_list
FROM parsed_requests
WHERE flaw IS NOT NULL OR salesorder_id NOT IN (SELECT salesorder_id FROM salesorder_header)
