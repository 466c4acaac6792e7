SELECT
    salesorder_id,
    picklist_id,
    salesorder_detail_id,
    max(name) AS bin_final_code,
    max(picklist_no) AS picklist_no,
    max(picklist_date) AS pick_date
FROM picklist_detail
SEMI JOIN salesorder_detail USING (salesorder_detail_id)
LEFT JOIN master_data ON kind = 'bin' AND master_id = bin_id
GROUP BY ALL
