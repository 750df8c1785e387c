WITH merged AS (
    SELECT aircraft_registration, scheduled_departure::DATE AS flight_date, cancelled,
        strftime(scheduled_departure, '%Y-%m') AS month_id,
        (epoch_us(actual_departure) - epoch_us(scheduled_departure) + 300000) // 600000
            BETWEEN 1500 AND 36000 AS is_delayed
    FROM (
        FROM flights ANTI JOIN deciding_changes USING (flight_id)
        UNION ALL BY NAME FROM deciding_changes WHERE change_kind <> 'D'
    )
),
months AS (
    SELECT aircraft_registration, month_id, count(DISTINCT flight_date) AS flight_days,
        count(*) FILTER (NOT cancelled) AS operated,
        count(*) FILTER (cancelled) + count(*) FILTER (is_delayed) AS disrupted
    FROM (
        FROM merged
        UNION ALL BY NAME SELECT aircraft_registration, month_id FROM activity WHERE cycles IS NULL
    )
    GROUP BY ALL
),
all_time AS (
    SELECT aircraft_registration, count(*) FILTER (NOT cancelled) AS total_departures
    FROM merged SEMI JOIN logbook_orders USING (aircraft_registration)
    GROUP BY ALL
)
SELECT aircraft_registration, month_id, flight_days,
    if(flight_days > 0 AND model IS NOT NULL, operated, NULL) AS total_operations,
    100 - 100 * disrupted / nullif(total_operations, 0) AS tdr, total_departures
FROM months
JOIN aircraft USING (aircraft_registration)
LEFT JOIN all_time USING (aircraft_registration)
