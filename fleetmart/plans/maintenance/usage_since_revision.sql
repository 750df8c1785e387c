WITH failed AS (
    SELECT row_number() OVER () AS copy_id, rtrim(maintenance_id, ' ') AS maintenance_id,
        aircraft_registration, start_time,
        (
            SELECT max(end_time) FROM event_rows AS overhaul
            WHERE overhaul.aircraft_registration = failure.aircraft_registration
                AND overhaul.kind = 'Revision' AND overhaul.duration_seconds >= 0
                AND overhaul.end_time <= failure.start_time
        ) AS revision_end
    FROM event_rows AS failure
    WHERE scheduled = '0' AND start_time IS NOT NULL
)
SELECT maintenance_id, failed.aircraft_registration, start_time, revision_end,
    count(flight_id) AS cycles_since, coalesce(sum(flown), 0)::DECIMAL(18, 2) AS hours_since
FROM failed
LEFT JOIN (FROM flight_rows WHERE NOT cancelled) AS operated
    ON operated.aircraft_registration = failed.aircraft_registration
    AND actual_departure < start_time
    AND actual_departure >= coalesce(revision_end, '-infinity'::TIMESTAMP)
GROUP BY copy_id, 1, 2, 3, 4
