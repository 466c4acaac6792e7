SELECT
    again.salesorder_id,
    min(earlier.salesorder_id) AS original_id,
    again.salesorder_no,
    again.grand_total,
    bool_or(
        again.salesorder_id IN (SELECT salesorder_id FROM sold_orders)
        AND earlier.salesorder_id IN (SELECT salesorder_id FROM sold_orders)
    ) AS is_counted_twice
FROM salesorder_header again
JOIN salesorder_header earlier USING (transaction_date)
WHERE earlier.salesorder_id < again.salesorder_id
    AND earlier.source IS NOT DISTINCT FROM again.source
    AND earlier.grand_total IS NOT DISTINCT FROM again.grand_total
    AND regexp_replace(earlier.salesorder_no, '^[^-]*-', '')
        = regexp_replace(again.salesorder_no, '^[^-]*-', '')
GROUP BY ALL
