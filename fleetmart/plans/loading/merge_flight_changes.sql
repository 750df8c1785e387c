SELECT flight_id, aircraft_registration, scheduled_departure, actual_departure, actual_arrival,
    cancelled, delay_code, passengers, change_id AS last_change_id
FROM (
    FROM flights ANTI JOIN deciding_changes USING (flight_id)
    UNION ALL BY NAME FROM deciding_changes WHERE change_kind <> 'D'
)
