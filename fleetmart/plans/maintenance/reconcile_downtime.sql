WITH booked AS (
    SELECT aircraft_registration, strftime(scheduled_departure, '%Y-%m') AS month_id,
        programmed AS is_scheduled,
        sum(epoch_us(scheduled_arrival) - epoch_us(scheduled_departure)) AS booked_us
    FROM maintenance_slots
    WHERE scheduled_arrival > scheduled_departure
    GROUP BY ALL
),
recorded AS (
    SELECT aircraft_registration, strftime(start_time, '%Y-%m') AS month_id,
        scheduled = '1' AS is_scheduled, sum(duration_seconds) * 1000000 AS recorded_us
    FROM event_rows
    WHERE end_time > start_time AND (scheduled = '1' OR kind = 'AircraftOnGround')
    GROUP BY ALL
)
SELECT aircraft_registration, month_id, is_scheduled,
    coalesce(booked_us, 0) / 3600e6 AS booked_hours,
    coalesce(recorded_us, 0) / 3600e6 AS recorded_hours,
    CASE
        WHEN recorded_us IS NULL THEN 'only_booked'
        WHEN booked_us IS NULL THEN 'only_recorded'
        WHEN abs(booked_us - recorded_us) <= 3600000000 THEN 'agree'
        ELSE 'differ'
    END AS verdict
FROM booked FULL JOIN recorded USING (aircraft_registration, month_id, is_scheduled)
