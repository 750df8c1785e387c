WITH required (table_name, aircraft_registration, row_ref, column_name, is_missing) AS (
    SELECT 'aircraft_lookup', aircraft_reg_code, line_no::VARCHAR,
        unnest(['aircraft_reg_code', 'aircraft_model', 'manufacturer']),
        unnest([aircraft_reg_code IS NULL, aircraft_model IS NULL, manufacturer IS NULL])
    FROM aircraft_lookup
    UNION ALL
    SELECT 'maintenance_events', aircraft_registration, maintenance_id,
        unnest(['maintenance_id', 'start_time', 'duration_seconds']),
        unnest([maintenance_id IS NULL, start_time IS NULL, duration_seconds IS NULL])
    FROM maintenance_events
    UNION ALL
    SELECT 'logbook_orders', aircraft_registration, NULL, 'work_order_id', work_order_id IS NULL
    FROM logbook_orders
    UNION ALL
    SELECT 'forecasted_orders', aircraft_registration, NULL, 'work_order_id', work_order_id IS NULL
    FROM forecasted_orders
    UNION ALL
    SELECT 'flights', aircraft_registration, flight_id, 'cancelled', cancelled IS NULL FROM flights
)
SELECT table_name, column_name, aircraft_registration, row_ref FROM required WHERE is_missing
