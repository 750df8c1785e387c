WITH records AS (
    SELECT *, 'lookup' AS source, 1 AS priority FROM aircraft
    UNION ALL BY NAME
    SELECT *, if(header_width = 4, 'registry', 'lessor') AS source,
        if(header_width = 4, 2, 3) AS priority
    FROM lookup_lines
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY priority, line_id DESC) AS choice FROM records
)
SELECT aircraft_registration, arg_min(serial_number, choice) AS serial_number,
    arg_min(model, choice) AS model, arg_min(manufacturer, choice) AS manufacturer,
    arg_min(source, choice) FILTER (model IS NOT NULL) AS model_source,
    count(DISTINCT source)::INT AS source_count
FROM ranked
GROUP BY aircraft_registration
