WITH picked AS (
    SELECT picklist_id, salesorder_detail_id, max(bin_final_code) AS bin_final_code
    FROM pick_by_line
    GROUP BY ALL
),
stops AS (
    SELECT
        picklist_id,
        bin_final_code,
        coalesce(item_id_bundle, e.item_id) AS item_id,
        coalesce(sum(IF(bom_composition_id IS NULL, qty_in_base, qty_bundle)), 0) AS qty,
        count(DISTINCT salesorder_id) AS order_count
    FROM picked
    JOIN bundle_expand e USING (salesorder_detail_id)
    GROUP BY ALL
)
SELECT
    picklist_id,
    row_number() OVER (PARTITION BY picklist_id ORDER BY bin_final_code NULLS LAST, item_id)
        AS stop_no,
    * EXCLUDE (picklist_id)
FROM stops
