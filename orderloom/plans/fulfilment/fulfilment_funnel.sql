WITH orders AS (
    SELECT
        date_trunc('month', timezone('UTC', transaction_date))::DATE AS sale_month,
        source,
        cancel_date,
        paid_date IS NOT NULL AS paid,
        paid AND finish_pick_date >= paid_date AS picked,
        picked AND finish_pack_date >= finish_pick_date AS packed,
        packed AND ship_date >= finish_pack_date AS shipped,
        shipped AND complete_date >= ship_date AS completed
    FROM salesorder_header
    LEFT JOIN order_status_pivot USING (salesorder_id)
)
SELECT
    sale_month,
    source,
    count(*) AS order_count,
    count(*) FILTER (paid) AS paid_count,
    count(*) FILTER (picked) AS picked_count,
    count(*) FILTER (packed) AS packed_count,
    count(*) FILTER (shipped) AS shipped_count,
    count(*) FILTER (completed) AS completed_count,
    count(cancel_date) AS cancelled_count
FROM orders
GROUP BY ALL
