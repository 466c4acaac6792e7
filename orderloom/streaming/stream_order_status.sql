SELECT
    *,
    CASE greatest(*COLUMNS('_date$'))
        WHEN cancel_date THEN '50'
        WHEN complete_date THEN '912'
        WHEN ship_date THEN '999'
        WHEN rts_date THEN '900'
        WHEN finish_pack_date THEN '800'
        WHEN start_pack_date THEN '700'
        WHEN finish_pick_date THEN '600'
        WHEN start_pick_date THEN '300'
        WHEN paid_date THEN '120'
    END AS current_action
FROM order_status_pivot
