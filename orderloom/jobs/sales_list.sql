SELECT * FROM sales_list_rows
