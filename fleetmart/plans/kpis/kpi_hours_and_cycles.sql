SELECT aircraft_registration, calendar_date AS flight_date,
    coalesce(sum(flown), 0)::DECIMAL(18, 2) AS flight_hours,
    count(actual_departure) AS flight_cycles
FROM flight_rows
GROUP BY ALL
