SELECT execution_place AS airport_id, aircraft_registration, model,
    count(*) FILTER (reporteur_class = 'MAREP') AS maintenance_logbook_count,
    total_flight_hours, total_departures
FROM logbook_orders JOIN lifetime USING (aircraft_registration)
GROUP BY ALL
