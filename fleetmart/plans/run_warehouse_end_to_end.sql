WITH accepted AS (
    SELECT aircraft_registration, calendar_date, flown, (cancelled IS FALSE)::INT AS cycle
    FROM flight_rows
    WHERE kind IN ('Flight', 'Maintenance', 'Buffer', 'Spare')
        AND regexp_full_match(delay_code, '[0-9]{2}') IS NOT FALSE
    UNION ALL BY NAME
    SELECT aircraft_registration, calendar_date, dos FROM pieces WHERE scheduled IS NOT NULL
    UNION ALL BY NAME
    SELECT aircraft_registration, reporting_date AS calendar_date, 1 AS report
    FROM logbook_orders
    WHERE kind IN ('Forecast', 'TechnicalLogBook') AND reporteur_class IN ('PIREP', 'MAREP')
        AND (mel IS NULL OR mel IN ('A', 'B', 'C', 'D'))
)
SELECT aircraft_registration, strftime(last_day(calendar_date), '%Y-%m') AS month_id,
    (day(last_day(calendar_date)) - coalesce(sum(dos), 0))::DECIMAL(18, 2) AS adis,
    coalesce(sum(flown), 0)::DECIMAL(18, 2) AS flight_hours,
    coalesce(sum(cycle), 0)::BIGINT AS cycles, count(report) AS reports,
    flight_hours / nullif(adis, 0) AS du, 100 * reports / nullif(cycles, 0) AS rrc
FROM accepted SEMI JOIN aircraft USING (aircraft_registration)
GROUP BY aircraft_registration, last_day(calendar_date)
