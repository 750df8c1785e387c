WITH offered AS (
    SELECT 'flight' AS fact_name, aircraft_registration, month_id, flown AS amount, true AS is_dated
    FROM flight_rows
    UNION ALL SELECT 'logbook', aircraft_registration, month_id, NULL, true FROM report_rows
    UNION ALL SELECT 'maintenance', aircraft_registration, month_id, dos, true FROM pieces
    UNION ALL
    SELECT 'maintenance', aircraft_registration, strftime(start_time, '%Y-%m'), NULL, false
    FROM event_rows
    WHERE (end_time >= start_time) IS NOT TRUE
)
SELECT fact_name, month_id,
    CASE
        WHEN NOT is_dated THEN 'bad_period'
        WHEN aircraft.aircraft_registration IS NULL THEN 'unknown_aircraft'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS row_count, sum(amount)::DECIMAL(18, 2) AS total_amount
FROM offered LEFT JOIN aircraft USING (aircraft_registration)
GROUP BY ALL
