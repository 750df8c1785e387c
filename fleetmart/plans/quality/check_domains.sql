WITH listed_values (table_name, column_name, bad_value, domain_name) AS (
    SELECT table_name, 'kind', kind, 'slot' FROM slot_rows
    UNION ALL SELECT 'maintenance_events', 'kind', kind, 'event' FROM maintenance_events
    UNION ALL SELECT 'interruptions', 'kind', kind, 'event' FROM interruptions
    UNION ALL
    SELECT 'forecasted_orders', unnest(['kind', 'frequency_units']),
        unnest([kind, frequency_units]), unnest(['order', 'unit'])
    FROM forecasted_orders
    UNION ALL
    SELECT 'logbook_orders', unnest(['kind', 'reporteur_class', 'mel']),
        unnest([kind, reporteur_class, mel]), unnest(['order', 'class', 'urgency'])
    FROM logbook_orders
),
domains (domain_name, allowed) AS (
    VALUES ('slot', ['Flight', 'Maintenance', 'Buffer', 'Spare']),
        ('event', ['Delay', 'Safety', 'AircraftOnGround', 'Maintenance', 'Revision']),
        ('order', ['Forecast', 'TechnicalLogBook']),
        ('unit', ['Flights', 'Days', 'Miles']),
        ('class', ['PIREP', 'MAREP']),
        ('urgency', ['A', 'B', 'C', 'D'])
)
SELECT table_name, column_name, bad_value, count(*) AS row_count
FROM listed_values JOIN domains USING (domain_name)
WHERE NOT list_contains(allowed, bad_value)
GROUP BY ALL
