SELECT *,
    1000 * reports / nullif(flight_hours, 0) AS rrh, 100 * reports / nullif(cycles, 0) AS rrc,
    1000 * pireps / nullif(flight_hours, 0) AS prrh, 100 * pireps / nullif(cycles, 0) AS prrc
FROM (
    SELECT manufacturer, month_id, sum(reports)::BIGINT AS reports, sum(pireps)::BIGINT AS pireps,
        sum(flight_hours)::DECIMAL(18, 2) AS flight_hours, sum(cycles)::BIGINT AS cycles
    FROM fleet_months
    WHERE flight_count > 0 OR reports > 0
    GROUP BY ALL
)
