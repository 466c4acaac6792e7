WITH lists AS (
    SELECT *, json_extract(IF(flaw IS NULL, label_list, NULL), '$[*]') AS elements
    FROM parsed_requests
),
records AS (
    SELECT *, generate_subscripts(elements, 1)::INT AS record_no, unnest(elements) AS element
    FROM lists
)
SELECT
    request_id,
    salesorder_id,
    record_no,
    try_cast(regexp_extract(element ->> '$.salesorder_id', '^-?[0-9]+$') AS BIGINT)
        AS record_order_id,
    element ->> '$.city_code' AS city_code,
    element ->> '$.district_code' AS district_code,
    element ->> '$.shipping_service' AS shipping_service,
    element ->> '$.logo_dropoff' AS logo_dropoff,
    element ->> '$.logo_delivery' AS logo_delivery,
    element ->> '$.masked_customer_name' AS masked_customer_name,
    element ->> '$.masked_customer_phone' AS masked_customer_phone,
    IF(regexp_matches(lower(shipping_service), 'sameday|int'), 1, 0) AS is_instant
FROM records
