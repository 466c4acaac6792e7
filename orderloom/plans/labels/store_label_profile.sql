SELECT
    master_id AS store_id,
    name AS store_name,
    name[:3] AS logo_store,
    IF(contains(lower(name), 'lunavo'), 'lunavo', 'other') AS brand,
    store_phone,
    CASE
        WHEN address IS NOT NULL THEN address
        WHEN json_valid(setting)
            THEN split_part(setting ->> '$.default_pickup_address.address', ' - ', 2)
    END AS store_address,
    ifnull(IF(json_valid(logo[1]), logo[1], NULL) ->> '$.thumbnail', '') AS store_logo
FROM master_data
WHERE kind = 'store'
