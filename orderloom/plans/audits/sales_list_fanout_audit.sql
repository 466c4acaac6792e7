WITH lines AS (
    SELECT
        o.salesorder_id,
        ifnull(line_total, 0) AS amount,
        (SELECT count(*) FROM invoice_header WHERE ref_no = salesorder_no) AS invoice_count,
        (SELECT count(*) FROM bundle_components c WHERE c.item_id = item.item_id) AS components
    FROM reportable_orders o
    JOIN salesorder_detail USING (salesorder_id)
    JOIN item USING (item_id)
    JOIN line_net_sales USING (salesorder_detail_id)
),
repeated AS (
    SELECT *, greatest(invoice_count, 1) * greatest(components, 1) AS copies FROM lines
)
SELECT
    salesorder_id,
    count(*) AS line_count,
    invoice_count,
    sum(copies)::BIGINT AS row_count,
    sum(amount) AS true_total,
    sum(amount * (copies - 1)) AS overstated_by
FROM repeated
GROUP BY ALL
HAVING row_count > line_count
