WITH offered AS (
    SELECT *, aircraft_registration IN (SELECT aircraft_registration FROM aircraft) AS was_listed,
        aircraft_registration IN (
            SELECT aircraft_registration FROM lookup_lines
            WHERE model IS NOT NULL AND manufacturer IS NOT NULL
        ) AS is_delivered
    FROM (
        SELECT 'flight' AS fact_name, aircraft_registration, month_id FROM flight_rows
        UNION ALL SELECT 'logbook', aircraft_registration, month_id FROM report_rows
        UNION ALL SELECT 'maintenance', aircraft_registration, month_id FROM pieces
    )
)
SELECT fact_name, month_id, count(*) FILTER (was_listed) AS first_load_rows,
    count(*) FILTER (NOT was_listed AND is_delivered) AS readmitted_rows,
    count(*) FILTER (NOT was_listed AND NOT is_delivered) AS waiting_rows
FROM offered
GROUP BY ALL
