WITH outages AS (
    SELECT 'maintenance_events' AS table_name, kind, duration_seconds FROM maintenance_events
    UNION ALL SELECT 'interruptions', kind, duration_seconds FROM interruptions
),
judged_orders AS (
    SELECT table_name,
        if(
            kind NOT IN ('Forecast', 'TechnicalLogBook')
                OR frequency_units NOT IN ('Flights', 'Days', 'Miles')
                OR reporteur_class NOT IN ('PIREP', 'MAREP') OR mel NOT IN ('A', 'B', 'C', 'D'),
            'bad_value', 'accepted'
        ) AS outcome
    FROM (
        SELECT 'forecasted_orders' AS table_name, * FROM forecasted_orders
        UNION ALL BY NAME SELECT 'logbook_orders' AS table_name, * FROM logbook_orders
    )
),
judged AS (
    SELECT table_name,
        if(
            kind IN ('Delay', 'Safety', 'AircraftOnGround', 'Maintenance', 'Revision'),
            'accepted', 'bad_value'
        ) AS outcome,
        duration_seconds
    FROM outages
    UNION ALL SELECT table_name, outcome, NULL FROM judged_orders
    UNION ALL SELECT 'work_orders', outcome, NULL FROM judged_orders WHERE outcome = 'accepted'
    UNION ALL SELECT 'work_packages', 'accepted', NULL FROM work_packages
    UNION ALL
    SELECT 'attachments',
        if(
            NOT regexp_full_match(file_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'),
            'bad_uuid', 'accepted'
        ),
        NULL
    FROM attachments
)
SELECT table_name, outcome, count(*) AS row_count, sum(duration_seconds)::BIGINT AS total_seconds
FROM judged
GROUP BY ALL
