WITH parsed AS (
    SELECT
        *,
        IF(json_valid(extra_info), extra_info, NULL) AS extra,
        nullif(lower(trim(extra ->> '$.cod_mutual_check', ' ')), '') AS flag,
        regexp_replace(note, '[\x{00A0}\x{200B}-\x{200D}]', ' ', 'g') AS blanked_note
    FROM salesorder_header
    LEFT JOIN contact USING (contact_id)
)
SELECT
    salesorder_id,
    regexp_replace(salesorder_no, '^[^-]*-', '') AS order_no,
    regexp_replace(trim(blanked_note, ' '), '[ \x09-\x0D]+', ' ', 'g') AS note,
    ifnull(parsed.dropshipper, '') AS dropshipper,
    IF(is_dropshipper, contact_name, ifnull(parsed.dropshipper, '')) AS dropshipper_bundle,
    ifnull(extra ->> '$.pickup_code', '') AS pick_code,
    CASE
        WHEN flag IN ('1', 'on') OR starts_with('true', flag) OR starts_with('yes', flag)
            THEN true
        WHEN flag IN ('0', 'of', 'off') OR starts_with('false', flag) OR starts_with('no', flag)
            THEN false
    END AS cod_check
FROM parsed
