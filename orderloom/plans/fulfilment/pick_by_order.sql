SELECT salesorder_id, picklist_id, max(picklist_no) AS picklist_no FROM pick_by_line GROUP BY ALL
