WITH order_sales AS (
    SELECT salesorder_id, sum(net_sales) AS net_sales FROM line_net_sales GROUP BY ALL
),
top_stores AS (
    SELECT DISTINCT ON (contact_id) contact_id, store_id AS top_store_id
    FROM sold_orders
    WHERE store_id IS NOT NULL
    GROUP BY contact_id, store_id
    ORDER BY count(*) DESC, store_id
)
SELECT
    contact_id,
    count(*) AS order_count,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date,
    count(DISTINCT source) AS channel_count,
    sum(net_sales) AS net_sales,
    sum(gross_profit) AS gross_profit,
    top_store_id
FROM sold_orders
JOIN contact USING (contact_id)
JOIN document_gross_profit ON doc_type = 'order' AND doc_id = salesorder_id
LEFT JOIN order_sales USING (salesorder_id)
LEFT JOIN top_stores USING (contact_id)
GROUP BY ALL
