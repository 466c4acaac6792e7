WITH couriers AS (
    SELECT DISTINCT ON (salesorder_id) salesorder_id, lower(shipper) AS shipper
    FROM salesorder_detail
    WHERE shipper IS NOT NULL
    ORDER BY salesorder_detail_id
)
SELECT
    timezone('UTC', ship_date)::DATE AS ship_day,
    shipper,
    count(*) AS order_count,
    coalesce(sum(total), 0) AS cod_amount,
    coalesce(sum(total) FILTER (complete_date IS NULL), 0) AS open_amount
FROM sold_orders
JOIN order_payment_terms USING (salesorder_id)
JOIN order_status_pivot USING (salesorder_id)
LEFT JOIN couriers USING (salesorder_id)
WHERE type_shipping = 'cod' AND ship_date IS NOT NULL
GROUP BY ALL
