WITH copies AS (
    SELECT start_time, count(flight_id) AS as_interruption, count(loaded_at) AS as_event
    FROM (FROM interruptions UNION ALL BY NAME FROM maintenance_events)
    GROUP BY start_time, rtrim(maintenance_id, ' '), aircraft_registration, airport, subsystem,
        duration_seconds, kind
    HAVING as_interruption > 0
)
SELECT strftime(start_time, '%Y-%m') AS month_id, count(*) AS row_count,
    count(*) FILTER (as_event = 0) AS missing_count,
    count(*) FILTER (as_event > 0 AND copy_number > as_event) AS surplus_copies
FROM (SELECT *, unnest(generate_series(1, as_interruption)) AS copy_number FROM copies)
GROUP BY ALL
