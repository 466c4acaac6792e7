SELECT
    sale_day,
    source,
    channel_name,
    count(*) AS order_count,
    count(*) FILTER (type_shipping = 'cod') AS cod_count,
    ifnull(sum(grand_total), 0) AS grand_total
FROM sold_orders
JOIN order_payment_terms USING (salesorder_id)
WHERE sale_day IS NOT NULL
GROUP BY ALL
