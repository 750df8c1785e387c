SELECT aircraft_registration, month_id, count(reported_delay) AS dy,
    count(delay_code) FILTER (exact > 15 AND exact < 360) AS dy_strict,
    avg(exact) FILTER (exact > 15 AND exact < 360) AS average_delay
FROM (SELECT *, delay_us / 60e6 AS exact FROM flight_rows)
GROUP BY ALL
