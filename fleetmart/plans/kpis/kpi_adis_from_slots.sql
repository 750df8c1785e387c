WITH grounded_days AS (
    SELECT aircraft_registration, scheduled_departure AS starts, scheduled_arrival AS ends,
        unnest(range(scheduled_departure::DATE, scheduled_arrival, INTERVAL 1 DAY)) AS midnight
    FROM slot_rows
    WHERE kind = 'Maintenance' AND scheduled_arrival > scheduled_departure
),
booked AS (
    SELECT aircraft_registration, last_day(midnight) AS month_end,
        epoch_us(least(ends, midnight + INTERVAL 1 DAY))
            - epoch_us(greatest(starts, midnight)) AS piece_us
    FROM grounded_days
    UNION ALL SELECT aircraft_registration, last_day(scheduled_departure), 0 FROM slot_rows
)
SELECT aircraft_registration, strftime(month_end, '%Y-%m') AS month_id,
    sum((piece_us + 432000000) // 864000000 * 0.01)::DECIMAL(18, 2) AS maintenance_days,
    (day(month_end) - maintenance_days)::DECIMAL(18, 2) AS adis
FROM booked
GROUP BY aircraft_registration, month_end
