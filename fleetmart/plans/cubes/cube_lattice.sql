SELECT grouping(model, month_id, departure_airport)::INT AS rolled_up,
    model, month_id, departure_airport AS airport_id, count(*) AS flight_count,
    count(*) FILTER (NOT cancelled) AS cycles, count(*) FILTER (cancelled) AS cn,
    coalesce(sum(flown), 0)::DECIMAL(18, 2) AS flight_hours,
    count(DISTINCT aircraft_registration) AS aircraft_count
FROM flight_rows JOIN aircraft USING (aircraft_registration)
GROUP BY CUBE (model, month_id, departure_airport)
HAVING flight_count > 0
