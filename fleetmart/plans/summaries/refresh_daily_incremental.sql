WITH merged AS (
    SELECT *, epoch_us(actual_arrival) - epoch_us(actual_departure) AS flown_us,
        epoch_us(actual_departure) - epoch_us(scheduled_departure) AS delay_us,
        sign(flown_us) * ((abs(flown_us) + 18000000) // 36000000) * 0.01 AS flown,
        sign(delay_us) * ((abs(delay_us) + 300000) // 600000) * 0.01 AS delay
    FROM (
        FROM flights ANTI JOIN deciding_changes USING (flight_id)
        UNION ALL BY NAME FROM deciding_changes WHERE change_kind <> 'D'
    )
)
SELECT aircraft_registration, scheduled_departure::DATE AS flight_date, model,
    sum(flown)::DECIMAL(18, 2) AS flight_hours,
    count(*) FILTER (NOT cancelled) AS total_operations, count(*) FILTER (cancelled) AS cn,
    count(*) FILTER (delay BETWEEN 15 AND 360) AS dy,
    sum(if(delay BETWEEN 15 AND 360, delay, 0))::DECIMAL(18, 2) AS tdd
FROM merged JOIN aircraft USING (aircraft_registration)
GROUP BY ALL
