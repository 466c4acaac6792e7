SELECT
    date_trunc('month', timezone('UTC', transaction_date))::DATE AS sale_month,
    count(*) AS row_count,
    count(DISTINCT doc_no) AS doc_count,
    sum(line_total) AS line_total,
    sum(net_sales) AS net_sales
FROM sales_list
GROUP BY ALL
