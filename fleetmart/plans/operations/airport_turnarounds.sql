WITH legs AS (
    SELECT DISTINCT aircraft_registration, actual_departure, actual_arrival, departure_airport,
        arrival_airport
    FROM flights
    WHERE NOT cancelled AND actual_arrival > actual_departure
),
stays AS (
    SELECT *, (epoch_us(lead(actual_departure) OVER w) - epoch_us(actual_arrival)) / 60e6 AS gap,
        lead(departure_airport) OVER w <> arrival_airport OR gap < 0 AS is_broken
    FROM legs
    WINDOW w AS (
        PARTITION BY aircraft_registration
        ORDER BY actual_departure, actual_arrival, departure_airport, arrival_airport
    )
)
SELECT arrival_airport AS airport_id, strftime(actual_arrival, '%Y-%m') AS month_id,
    count(*) AS pair_count, count(*) FILTER (is_broken) AS broken_count,
    count(*) FILTER (NOT is_broken AND gap <= 360) AS turnaround_count,
    avg(gap) FILTER (NOT is_broken AND gap <= 360) AS mean_turnaround_minutes
FROM stays
WHERE gap IS NOT NULL
GROUP BY ALL
