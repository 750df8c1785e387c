WITH pointers (table_name, column_name, target) AS (
    SELECT 'flights', 'aircraft_registration', aircraft_registration FROM flights
    UNION ALL
    SELECT 'maintenance_events', 'aircraft_registration', aircraft_registration
    FROM maintenance_events
    UNION ALL
    SELECT 'logbook_orders', unnest(['aircraft_registration', 'work_package_id']),
        unnest([aircraft_registration, work_package_id::VARCHAR])
    FROM logbook_orders
    UNION ALL
    SELECT 'forecasted_orders', unnest(['aircraft_registration', 'work_package_id']),
        unnest([aircraft_registration, work_package_id::VARCHAR])
    FROM forecasted_orders
    UNION ALL SELECT 'interruptions', 'flight_id', flight_id FROM interruptions
    UNION ALL SELECT 'attachments', 'maintenance_id', rtrim(maintenance_id, ' ') FROM attachments
),
targets (column_name, target) AS (
    SELECT 'aircraft_registration', aircraft_reg_code FROM aircraft_lookup
    UNION ALL SELECT 'flight_id', flight_id FROM flights
    UNION ALL SELECT 'work_package_id', work_package_id::VARCHAR FROM work_packages
    UNION ALL SELECT 'maintenance_id', rtrim(maintenance_id, ' ') FROM maintenance_events
)
SELECT table_name, column_name, target AS missing_value, count(*) AS row_count
FROM pointers ANTI JOIN targets USING (column_name, target)
WHERE target IS NOT NULL
GROUP BY ALL
