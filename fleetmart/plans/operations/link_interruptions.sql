SELECT rtrim(maintenance_id, ' ') AS maintenance_id, flight_id, hit.aircraft_registration, hit.kind,
    scheduled_departure IS NOT NULL AS matched, scheduled_departure, cancelled, passengers,
    delay AS delay_minutes
FROM interruptions AS hit LEFT JOIN flight_rows USING (flight_id)
