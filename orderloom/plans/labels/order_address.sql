-- For the channel that shows only the street, the five hidden pieces leave their blanks.
WITH pieces AS (
    SELECT
        salesorder_id,
        source,
        IF(source = 0, '', ifnull(shipping_address, s_address)) AS street,
        ', ' || ifnull(shipping_area, s_area) AS area,
        ifnull(shipping_city, s_city) AS city,
        ', ' || ifnull(shipping_province, s_province) AS province,
        ', ' || ifnull(shipping_post_code, s_post_code) AS post_code,
        concat_ws(' ', street, area) AS locality,
        concat_ws(' ', city, province, post_code) AS region,
        shipping_country
    FROM salesorder_header
    LEFT JOIN contact USING (contact_id)
)
SELECT
    salesorder_id,
    IF(
        source = 64,
        concat_ws(' ', street, '', '', '', '', ''),
        concat_ws(' ', locality, region, shipping_country)
    ) AS full_address
FROM pieces
