SELECT
    salesorder_id,
    IF(
        payment_method IS DISTINCT FROM 'NON COD' AND (
            is_cod
            OR regexp_full_match(payment_method, 'Cash.on.Delivery|CashOnDelivery', 's')
            OR regexp_matches(payment_method, 'COD|Bayar di Tempat')
        ),
        'cod',
        'non cod'
    ) AS type_shipping,
    IF(source = 64, h.total_amount_mp, grand_total) AS total,
    ifnull(h.total_amount_mp, grand_total::DECIMAL(38, 2) + buyer_shipping_cost) AS total_amount_mp,
    IF(source IN (64, 128, 131076), h.total_amount_mp, grand_total) AS total_bundle,
    IF(source = 1, grand_total, ifnull(h.total_amount_mp, 0)) AS total_amount_mp_bundle,
    IF(source = 1, shipping_cost, buyer_shipping_cost) AS buyer_shipping_cost_bundle
FROM salesorder_header h
