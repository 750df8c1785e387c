SELECT execution_place AS airport_id, aircraft_registration,
    count(*) FILTER (reporteur_class = 'MAREP') AS mareps,
    1000 * mareps / nullif(total_flight_hours, 0) AS mrrh,
    100 * mareps / nullif(total_departures, 0) AS mrrc
FROM logbook_orders JOIN lifetime USING (aircraft_registration)
GROUP BY execution_place, aircraft_registration, total_flight_hours, total_departures
