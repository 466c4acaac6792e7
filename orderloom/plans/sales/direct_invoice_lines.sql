-- Amounts are integers of millionths here, so that net sales is rounded from an exact fraction.
WITH lines AS (
    SELECT
        *,
        (price::DECIMAL(30, 2) * qty_in_base * 1000000)::HUGEINT AS gross,
        nullif(sum(gross) OVER (PARTITION BY invoice_id), 0) AS whole
    FROM invoice_detail
    JOIN sales_documents ON doc_type = 'invoice' AND doc_id = invoice_id
    WHERE salesorder_detail_id IS NULL
),
fractions AS (
    SELECT
        *,
        gross / whole AS share,
        (gross + ((tax_amount::DECIMAL(30, 2) - disc_amount) * 1000000)::HUGEINT) * whole
            + gross * (net_fees * 1000000)::HUGEINT AS numerator
    FROM lines
)
SELECT
    invoice_detail_id,
    invoice_id,
    share,
    COLUMNS(['service_fee', 'add_fee', 'shipping_cost', 'insurance_cost']) * share AS '\0',
    round(price::DECIMAL(38, 2) * qty_in_base - coalesce(disc_amount, 0)) AS line_total,
    (sign(numerator) * sign(whole) * ((abs(numerator) // abs(whole) + 5000) // 10000))
        ::DECIMAL(36, 0) * 0.01 AS net_sales
FROM fractions
