SELECT DISTINCT ON (source) source, name AS channel_name
FROM master_data
WHERE kind = 'channel'
ORDER BY master_id
