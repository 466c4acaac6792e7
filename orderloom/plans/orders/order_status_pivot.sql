SELECT
    salesorder_id,
    max(created_date) FILTER (action_id = '120') AS paid_date,
    max(created_date) FILTER (action_id = '300') AS start_pick_date,
    max(created_date) FILTER (action_id = '600') AS finish_pick_date,
    max(created_date) FILTER (action_id = '700') AS start_pack_date,
    max(created_date) FILTER (action_id = '800') AS finish_pack_date,
    max(created_date) FILTER (action_id = '900') AS rts_date,
    max(created_date) FILTER (action_id = '999') AS ship_date,
    max(created_date) FILTER (action_id = '912') AS complete_date,
    max(created_date) FILTER (action_id = '50') AS cancel_date
FROM salesorder_status
GROUP BY salesorder_id
