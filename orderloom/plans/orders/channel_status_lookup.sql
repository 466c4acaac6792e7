WITH statuses AS (
    SELECT DISTINCT ON (source, channel_status)
        source, channel_status, name AS status_mp, internal_status
    FROM master_data
    WHERE kind = 'channel_status'
    ORDER BY master_id
)
SELECT salesorder_id, source, channel_status, channel_name, status_mp, internal_status
FROM salesorder_header
LEFT JOIN channel_names USING (source)
LEFT JOIN statuses USING (source, channel_status)
