WITH measured AS (
    SELECT aircraft_registration, model, last_day(calendar_date) AS month_end,
        if(
            model IS NOT NULL,
            COLUMNS('^(adoss|adosu|dy|tdd|cn|reports|pireps|flight_hours|cycles)$'),
            NULL
        )
    FROM activity JOIN aircraft USING (aircraft_registration)
)
SELECT aircraft_registration, model, year(month_end)::INT AS year, month(month_end)::INT AS month,
    sum(adoss + adosu)::DECIMAL(18, 2) AS ados,
    sum(adoss)::DECIMAL(18, 2) AS adoss, sum(adosu)::DECIMAL(18, 2) AS adosu,
    (day(month_end) - ados)::DECIMAL(18, 2) AS adis,
    sum(dy)::BIGINT AS delay_count, sum(tdd)::DECIMAL(18, 2) AS total_delay_duration,
    sum(cn)::BIGINT AS cancellation_count,
    sum(reports)::BIGINT AS total_logbook_count, sum(pireps)::BIGINT AS pilot_logbook_count,
    sum(flight_hours)::DECIMAL(18, 2) AS flight_hours, sum(cycles)::BIGINT AS total_operations
FROM measured
GROUP BY aircraft_registration, model, month_end
