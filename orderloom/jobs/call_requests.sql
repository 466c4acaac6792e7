-- The sound print calls as requests: one row per call and order, with the records that name it.
WITH sound AS (
    SELECT DISTINCT *
    FROM print_call
    WHERE CASE
        WHEN label_list IS NULL THEN true
        WHEN json_valid(label_list) THEN json_type(label_list) = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(label_list, '$[*]'))
    END
),
elements AS (
    SELECT call_id, unnest(json_extract(label_list, '$[*]')) AS element FROM sound
),
lists AS (
    SELECT
        call_id,
        try_cast(regexp_extract(element ->> '$.salesorder_id', '^-?[0-9]+$') AS BIGINT)
            AS salesorder_id,
        to_json(list(element))::VARCHAR AS label_list
    FROM elements
    GROUP BY ALL
)
SELECT call_id AS request_id, salesorder_id, called_at AS requested_at, label_list
FROM (SELECT call_id, called_at, unnest(list_distinct(order_ids)) AS salesorder_id FROM sound)
LEFT JOIN lists USING (call_id, salesorder_id)
