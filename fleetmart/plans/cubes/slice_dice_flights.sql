SELECT flight_id, aircraft_registration, model, departure_airport AS airport_id,
    calendar_date AS flight_date, delay AS delay_minutes,
    (passengers * delay)::DECIMAL(18, 2) AS passenger_minutes
FROM flight_rows JOIN aircraft USING (aircraft_registration)
WHERE NOT cancelled AND calendar_date BETWEEN '2023-12-01' AND '2024-02-29'
    AND reported_delay IS NOT NULL AND manufacturer IN ('Brindaal', 'Corvessa')
