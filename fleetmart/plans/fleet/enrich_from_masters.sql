WITH masters AS (
    SELECT serial_number, count(DISTINCT [model, manufacturer]) AS versions,
        if(versions = 1, min(model), NULL) AS master_model,
        if(versions = 1, min(manufacturer), NULL) AS master_manufacturer
    FROM master_lines
    GROUP BY serial_number
)
SELECT aircraft_registration, serial_number, model AS lookup_model,
    manufacturer AS lookup_manufacturer, master_model, master_manufacturer,
    CASE
        WHEN versions IS NULL THEN 'missing'
        WHEN versions > 1 THEN 'ambiguous'
        WHEN model <> master_model OR manufacturer <> master_manufacturer THEN 'conflict'
        ELSE 'matched'
    END AS match_status
FROM aircraft LEFT JOIN masters USING (serial_number)
