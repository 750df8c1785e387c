SELECT aircraft_registration, strftime(calendar_date, '%Y%m%d')::INT AS time_id,
    departure_airport AS airport_id, flown AS flight_hours, delay AS delay_duration,
    cancelled::INT::VARCHAR AS cancelled
FROM flight_rows
