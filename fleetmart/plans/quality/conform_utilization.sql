SELECT aircraft_registration, calendar_date,
    try_cast(round(adoss) AS DECIMAL(2, 0)) AS scheduled_out_of_service,
    try_cast(round(adosu) AS DECIMAL(2, 0)) AS unscheduled_out_of_service,
    try_cast(round(flight_hours) AS DECIMAL(2, 0)) AS flight_hours,
    try_cast(cycles AS DECIMAL(2, 0)) AS flight_cycles,
    try_cast(dy AS DECIMAL(2, 0)) AS delays,
    try_cast(round(tdd) AS DECIMAL(3, 0)) AS delayed_minutes,
    try_cast(cn AS DECIMAL(2, 0)) AS cancellations,
    CASE
        WHEN adoss >= 99.5 THEN 'scheduled_out_of_service'
        WHEN adosu >= 99.5 THEN 'unscheduled_out_of_service'
        WHEN abs(flight_hours) >= 99.5 THEN 'flight_hours'
        WHEN cycles > 99 THEN 'flight_cycles'
        WHEN dy > 99 THEN 'delays'
        WHEN tdd >= 999.5 THEN 'delayed_minutes'
        WHEN cn > 99 THEN 'cancellations'
    END AS reject_reason
FROM aircraft_days
