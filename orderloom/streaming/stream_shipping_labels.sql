SELECT * FROM shipping_label
