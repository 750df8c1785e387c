WITH formatted (table_name, column_name, row_ref, bad_value, pattern) AS (
    SELECT 'flights', 'delay_code', flight_id, delay_code, '[0-9]{2}' FROM flights
    UNION ALL
    SELECT 'interruptions', 'delay_code', flight_id, delay_code, '[0-9]{2}' FROM interruptions
    UNION ALL
    SELECT 'attachments', 'file_id', maintenance_id, file_id,
        '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'
    FROM attachments
)
SELECT * EXCLUDE (pattern) FROM formatted WHERE NOT regexp_full_match(bad_value, pattern)
