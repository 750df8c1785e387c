SELECT aircraft_registration, model, sum(flight_hours)::DECIMAL(18, 2) AS total_flight_hours,
    count(*) FILTER (cycles = 1) AS total_departures, count(reports) AS total_logbook_count,
    count(*) FILTER (pireps = 1) AS pilot_logbook_count
FROM aircraft LEFT JOIN activity USING (aircraft_registration)
GROUP BY ALL
