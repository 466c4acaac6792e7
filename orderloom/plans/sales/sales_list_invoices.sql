SELECT * EXCLUDE (doc_type, doc_id) FROM sales_list_by_document WHERE doc_type = 'invoice'
