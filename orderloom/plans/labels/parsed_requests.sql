-- Each print request once, with what is wrong with its list, if anything.
SELECT DISTINCT
    *,
    CASE
        WHEN label_list IS NULL THEN NULL
        WHEN NOT json_valid(label_list) THEN 'bad_json'
        WHEN json_type(label_list) <> 'ARRAY' THEN 'bad_shape'
        WHEN NOT list_has_all(['OBJECT'], json_type(label_list, '$[*]')) THEN 'bad_shape'
    END AS flaw
FROM label_request
