WITH used AS (
    SELECT aircraft_registration FROM flights
    UNION ALL SELECT aircraft_registration FROM maintenance_events
    UNION ALL SELECT aircraft_registration FROM logbook_orders
)
SELECT aircraft_registration, coalesce(model, 'UNKNOWN') AS model,
    coalesce(manufacturer, 'UNKNOWN') AS manufacturer,
    aircraft.aircraft_registration IS NULL AS is_phantom,
    count(used.aircraft_registration) AS fact_rows
FROM aircraft FULL JOIN used USING (aircraft_registration)
GROUP BY ALL
