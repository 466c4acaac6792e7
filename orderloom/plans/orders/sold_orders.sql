-- The orders that count as sales, with all their columns and their day and month in UTC.
SELECT
    h.*,
    channel_name,
    status_mp,
    timezone('UTC', transaction_date)::DATE AS sale_day,
    date_trunc('month', sale_day)::DATE AS sale_month
FROM salesorder_header h
JOIN channel_status_lookup USING (salesorder_id)
WHERE is_paid AND is_canceled IS DISTINCT FROM true AND internal_status IS DISTINCT FROM 'CANCELED'
