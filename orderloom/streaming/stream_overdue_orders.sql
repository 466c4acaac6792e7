SELECT
    salesorder_id,
    min(created_date) FILTER (action_id = '120') AS first_paid_date,
    first_paid_date + INTERVAL 24 HOUR AS deadline,
    min(created_date) FILTER (action_id IN ('900', '999', '50')) AS handled_date
FROM salesorder_status
GROUP BY salesorder_id
HAVING deadline < (SELECT max(created_date) FROM salesorder_status)
    AND (handled_date IS NULL OR handled_date > deadline)
