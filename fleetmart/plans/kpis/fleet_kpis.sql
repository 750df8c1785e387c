WITH departures AS (
    SELECT aircraft_registration, month_id, count(actual_departure) AS take_offs,
        count(strict_us) AS strict_delays, sum(strict_us) AS strict_us,
        count(strict_us) FILTER (delay_code IS NOT NULL) AS dy_strict
    FROM (
        SELECT *,
            if(delay_us > 900e6 AND delay_us < 21600e6, round(delay_us, -4), NULL) AS strict_us
        FROM flight_rows
    )
    GROUP BY ALL
)
SELECT manufacturer, model, year, flight_count, take_offs, dy_strict,
    flight_hours, cycles, adoss, adosu,
    (adoss + adosu)::DECIMAL(18, 2) AS ados, adis,
    flight_hours / nullif(adis, 0) AS du, cycles / nullif(adis, 0) AS dc,
    100 * dy / nullif(cycles, 0) AS dyr, 100 * cn / nullif(cycles, 0) AS cnr,
    100 - 100 * (dy + cn) / nullif(cycles, 0) AS tdr, 10 * tdd / nullif(dy, 0) AS ad,
    strict_us / (60e6 * strict_delays) AS average_delay,
    1000 * reports / nullif(flight_hours, 0) AS rrh, 100 * reports / nullif(cycles, 0) AS rrc,
    1000 * pireps / nullif(flight_hours, 0) AS prrh, 100 * pireps / nullif(cycles, 0) AS prrc,
    1000 * mareps / nullif(flight_hours, 0) AS mrrh, 100 * mareps / nullif(cycles, 0) AS mrrc
FROM (
    SELECT manufacturer, model, year,
        sum(COLUMNS('^(flight_hours|tdd|adoss|adosu|adis)$'))::DECIMAL(18, 2),
        sum(COLUMNS('^(cycles|cn|dy|reports|pireps|mareps)$'))::BIGINT,
        coalesce(sum(COLUMNS('^(flight_count|take_offs|dy_strict|strict_delays)$')), 0)::BIGINT,
        sum(strict_us) AS strict_us
    FROM fleet_months LEFT JOIN departures USING (aircraft_registration, month_id)
    GROUP BY manufacturer, model, year
)
