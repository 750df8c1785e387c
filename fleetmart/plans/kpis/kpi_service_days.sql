WITH whole_events AS (
    SELECT aircraft_registration, strftime(start_time, '%Y-%m') AS month_id,
        sum((duration_seconds + 432) // 864 * 0.01) AS booked
    FROM event_rows
    WHERE scheduled IS NOT NULL AND duration_seconds >= 0
    GROUP BY ALL
)
SELECT aircraft_registration, month_id, adoss, adosu, (adoss + adosu)::DECIMAL(18, 2) AS ados, adis,
    coalesce(booked, 0)::DECIMAL(18, 2) AS ados_unsplit
FROM fleet_months LEFT JOIN whole_events USING (aircraft_registration, month_id)
WHERE piece_count > 0
