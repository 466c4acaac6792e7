WITH orders AS (
    SELECT
        contact_id,
        min(sale_month) OVER (PARTITION BY contact_id) AS cohort_month,
        date_diff('month', cohort_month, sale_month)::INT AS months_since
    FROM sold_orders
    WHERE contact_id IS NOT NULL AND sale_month IS NOT NULL
)
SELECT
    cohort_month,
    months_since,
    count(*) AS order_count,
    count(DISTINCT contact_id) AS buyer_count,
    buyer_count / first(buyer_count) OVER (PARTITION BY cohort_month ORDER BY months_since)
        AS retention
FROM orders
GROUP BY cohort_month, months_since
