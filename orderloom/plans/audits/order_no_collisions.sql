WITH mixed AS (
    SELECT order_no, request_id
    FROM label_request
    JOIN order_label_text USING (salesorder_id)
    GROUP BY ALL
    HAVING count(DISTINCT salesorder_id) > 1
)
SELECT
    order_no,
    count(*) AS order_count,
    count(DISTINCT salesorder_no) AS number_count,
    min(salesorder_id) AS first_order_id,
    (SELECT count(*) FROM mixed WHERE mixed.order_no = t.order_no) AS shared_request_count
FROM salesorder_header
JOIN order_label_text t USING (salesorder_id)
WHERE order_no IS NOT NULL
GROUP BY order_no
HAVING order_count > 1
