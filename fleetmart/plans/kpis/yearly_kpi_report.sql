WITH months AS (
    SELECT aircraft_registration, last_day(calendar_date) AS month_end,
        coalesce(sum(COLUMNS('^(adoss|adosu|flight_hours|cycles|cn|dy|reports)$')), 0)
    FROM activity JOIN aircraft USING (aircraft_registration)
    WHERE model IS NOT NULL AND manufacturer IS NOT NULL
        AND (reporteur_id IS NULL OR reporteur_id IN (SELECT person_id FROM people))
    GROUP BY 1, 2
)
SELECT aircraft_registration, year(month_end)::INT AS year,
    sum(day(month_end) - adoss - adosu)::DECIMAL(18, 2) AS adis,
    sum(flight_hours) / nullif(adis, 0) AS du, sum(cycles) / nullif(adis, 0) AS dc,
    100 - 100 * sum(dy + cn) / nullif(sum(cycles), 0) AS tdr,
    1000 * sum(reports) / nullif(sum(flight_hours), 0) AS rrh,
    100 * sum(reports) / nullif(sum(cycles), 0) AS rrc
FROM months
GROUP BY 1, 2
