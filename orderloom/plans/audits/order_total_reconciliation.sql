SELECT
    salesorder_id,
    count(salesorder_detail_id) AS line_count,
    ifnull(sub_total, 0) - ifnull(sum(price::DECIMAL(38, 2) * qty_in_base), 0) AS sub_total_gap,
    ifnull(total_disc, 0) - ifnull(sum(disc_amount), 0) AS disc_gap
FROM salesorder_header
LEFT JOIN salesorder_detail USING (salesorder_id)
GROUP BY salesorder_id, sub_total, total_disc
HAVING line_count = 0 OR abs(sub_total_gap) > 1 OR abs(disc_gap) > 1
