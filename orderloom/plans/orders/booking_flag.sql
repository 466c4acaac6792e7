SELECT salesorder_id, IF(length(booking_no) > 0, 'Ya', 'Tidak') AS has_booking, booking_no
FROM salesorder_header
