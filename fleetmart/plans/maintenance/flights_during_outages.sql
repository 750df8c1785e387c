SELECT flight_id, aircraft_registration, actual_departure,
    count(*) AS open_events, max(end_time) AS released_at
FROM (SELECT *, row_number() OVER () AS copy_id FROM flights)
JOIN event_rows USING (aircraft_registration)
WHERE event_rows.kind IN ('Maintenance', 'Revision', 'AircraftOnGround', 'Safety')
    AND start_time <= actual_departure AND actual_departure < end_time
GROUP BY copy_id, flight_id, aircraft_registration, actual_departure
