WITH sizes (table_name, row_ref, column_name, reject_reason, size, largest) AS (
    SELECT 'flight', flight_id, unnest(['aircraft_registration', 'airport_id']), 'too_long',
        length(rtrim(unnest([aircraft_registration, departure_airport]), ' ')), unnest([6, 3])
    FROM flights
    UNION ALL
    SELECT 'flight', flight_id, unnest(['flight_hours', 'delay_duration']), 'overflow',
        unnest([flown, delay]), 999.99
    FROM flight_rows
    UNION ALL
    SELECT 'aircraft', aircraft_registration,
        unnest(['aircraft_registration', 'model', 'manufacturer']), 'too_long',
        length(rtrim(unnest([aircraft_registration, model, manufacturer]), ' ')),
        unnest([6, 15, 10])
    FROM aircraft
)
SELECT table_name, row_ref, column_name, reject_reason, size::DECIMAL(18, 2) AS found
FROM sizes
WHERE abs(size) > largest
