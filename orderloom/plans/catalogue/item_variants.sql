SELECT
    item_id,
    IF(
        len(variation_values) > 0,
        coalesce(
            list_aggregate(
                [IF(json_valid(v), v, NULL) ->> '$.value' FOR v IN variation_values],
                'string_agg',
                '-'
            ),
            ''
        ),
        ' '
    ) AS variant
FROM item
