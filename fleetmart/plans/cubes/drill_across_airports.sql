WITH happenings AS (
    SELECT departure_airport AS airport_id, month_id,
        (cancelled IS FALSE)::INT AS departures, (cancelled IS TRUE)::INT AS cancellations
    FROM flight_rows
    UNION ALL BY NAME SELECT execution_place AS airport_id, month_id, 1 AS reports FROM report_rows
    UNION ALL BY NAME
    SELECT airport AS airport_id, strftime(start_time, '%Y-%m') AS month_id, 1 AS outages
    FROM maintenance_events
)
SELECT airport_id, month_id, sum(COLUMNS(* EXCLUDE (airport_id, month_id)))::BIGINT
FROM happenings
GROUP BY airport_id, month_id
