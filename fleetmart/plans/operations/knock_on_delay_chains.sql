WITH legs AS (
    SELECT *, delay_us >= 900e6 AS is_late,
        row_number() OVER (
            ORDER BY scheduled_departure, flight_id, scheduled_arrival, delay_us
        ) AS place
    FROM (
        SELECT DISTINCT aircraft_registration, scheduled_departure, flight_id, scheduled_arrival,
            delay_us
        FROM flight_rows
        WHERE NOT cancelled AND actual_departure IS NOT NULL
    )
),
late_legs AS (
    SELECT *,
        (
            lag(is_late) OVER w AND lag(scheduled_arrival) OVER w
                BETWEEN scheduled_departure - INTERVAL 3 HOUR AND scheduled_departure
        ) IS TRUE AS inherits
    FROM legs
    WINDOW w AS (PARTITION BY aircraft_registration ORDER BY place)
    QUALIFY is_late
),
chained AS (
    SELECT *,
        max(place) FILTER (NOT inherits)
            OVER (PARTITION BY aircraft_registration ORDER BY place) AS chain_start
    FROM late_legs
),
chains AS (
    SELECT aircraft_registration, arg_min(flight_id, place) AS first_flight_id,
        min(scheduled_departure) AS first_departure, count(*) AS leg_count,
        sum(delay_us) FILTER (inherits) / 60e6 AS knock_on_minutes
    FROM chained
    GROUP BY aircraft_registration, chain_start
)
SELECT *, first_flight_id IN (SELECT flight_id FROM interruptions) AS technical_start
FROM chains
WHERE leg_count > 1
