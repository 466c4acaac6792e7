WITH spans AS (
    SELECT
        location_id,
        epoch_us(start_pick_date) - epoch_us(paid_date) AS wait,
        epoch_us(finish_pick_date) - epoch_us(start_pick_date) AS pick,
        epoch_us(finish_pack_date) - epoch_us(start_pack_date) AS pack,
        epoch_us(ship_date) - epoch_us(rts_date) AS handover,
        epoch_us(ship_date) - epoch_us(paid_date) AS total
    FROM salesorder_header
    JOIN order_status_pivot USING (salesorder_id)
),
durations AS (
    UNPIVOT spans ON wait, pick, pack, handover, total INTO NAME stage VALUE micros
)
SELECT
    location_id,
    stage,
    count(*) AS order_count,
    avg(micros) / 3.6e9 AS mean_hours,
    list(micros ORDER BY micros)[(count(*) + 1) // 2] / 3.6e9 AS median_hours,
    list(micros ORDER BY micros)[(9 * count(*) + 9) // 10] / 3.6e9 AS p90_hours
FROM durations
WHERE micros >= 0
GROUP BY location_id, stage
