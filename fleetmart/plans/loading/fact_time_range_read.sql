SELECT strftime(calendar_date, '%Y%m%d')::INT AS time_id, departure_airport AS airport_id, month_id,
    count(*) AS flight_count, sum(flown)::DECIMAL(18, 2) AS flight_hours
FROM flight_rows
WHERE calendar_date BETWEEN '2023-12-20' AND '2024-03-10'
GROUP BY ALL
