WITH lines AS (
    SELECT
        salesorder_detail_id,
        salesorder_id,
        greatest(price::DECIMAL(30, 2) * qty_in_base * 1000000, 0)::HUGEINT AS worth,
        IF(max(worth) OVER (PARTITION BY salesorder_id) > 0, worth, 1) AS weight
    FROM salesorder_detail
),
fees AS (
    UNPIVOT (SELECT * FROM sales_documents WHERE doc_type = 'order')
    ON service_fee, add_fee, shipping_cost, insurance_cost
    INTO NAME fee VALUE amount
),
shares AS (
    SELECT
        *,
        (abs(amount) * 100)::HUGEINT AS cents,
        cents * weight // sum(weight) OVER charge AS dealt,
        cents * weight % sum(weight) OVER charge AS remainder
    FROM lines
    JOIN fees ON doc_id = salesorder_id
    WINDOW charge AS (PARTITION BY salesorder_id, fee)
),
settled AS (
    SELECT
        *,
        row_number() OVER (charge ORDER BY remainder DESC, salesorder_detail_id)
            <= cents - sum(dealt) OVER charge AS is_topped_up,
        ((sign(amount) * (dealt + is_topped_up::INT))::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)
            AS booked
    FROM shares
    WINDOW charge AS (PARTITION BY salesorder_id, fee)
)
SELECT
    salesorder_detail_id,
    salesorder_id,
    max(booked) FILTER (fee = 'service_fee') AS service_fee,
    max(booked) FILTER (fee = 'add_fee') AS add_fee,
    max(booked) FILTER (fee = 'shipping_cost') AS shipping_cost,
    max(booked) FILTER (fee = 'insurance_cost') AS insurance_cost
FROM settled
GROUP BY ALL
