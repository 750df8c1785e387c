WITH candidates (key_name, key_value) AS (
    SELECT 'aircraft', aircraft_reg_code FROM aircraft_lookup
    UNION ALL SELECT 'flight', flight_id FROM flights
    UNION ALL SELECT 'event', rtrim(maintenance_id, ' ') FROM maintenance_events
    UNION ALL SELECT 'package', work_package_id::VARCHAR FROM work_packages
    UNION ALL
    SELECT 'file', translate(file_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM attachments
    UNION ALL SELECT 'order', work_order_id::VARCHAR FROM forecasted_orders
    UNION ALL SELECT 'order', work_order_id::VARCHAR FROM logbook_orders
    UNION ALL
    SELECT 'maintenance_slot',
        aircraft_registration || strftime(scheduled_departure, '|%Y-%m-%d %H:%M:%S')
    FROM maintenance_slots
)
SELECT key_name, key_value, if(key_value IS NULL, 'null_key', 'duplicate') AS problem,
    count(*) AS row_count
FROM candidates
GROUP BY ALL
HAVING key_value IS NULL OR row_count > 1
