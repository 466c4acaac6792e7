WITH quantities AS (
    SELECT request_id, order_no, item_code, qty_in_base AS ordered
    FROM parsed_requests
    JOIN order_label_text USING (salesorder_id)
    JOIN salesorder_detail USING (salesorder_id)
    LEFT JOIN item USING (item_id)
    WHERE flaw IS NULL
    UNION ALL BY NAME
    SELECT request_id, order_no, item_code, qty_in_base AS printed FROM shipping_label
)
SELECT
    request_id,
    order_no,
    item_code,
    ifnull(sum(ordered), 0) AS ordered_qty,
    ifnull(sum(printed), 0) AS printed_qty
FROM quantities
GROUP BY ALL
HAVING ordered_qty <> printed_qty
