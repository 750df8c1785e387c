-- Each piece adds only the time by which it reaches past the pieces that start before it.
WITH spans AS (
    SELECT aircraft_registration, last_day(midnight) AS month_end,
        epoch_us(greatest(start_time, midnight)) AS from_us, from_us + piece_us AS to_us
    FROM pieces
    WHERE duration_seconds > 0
),
fresh AS (
    SELECT *, greatest(to_us - greatest(from_us, max(to_us) OVER earlier), 0) AS fresh_us
    FROM spans
    WINDOW earlier AS (
        PARTITION BY aircraft_registration ORDER BY from_us
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT aircraft_registration, strftime(month_end, '%Y-%m') AS month_id,
    sum(fresh_us) / 86400e6 AS days_out, 1 - days_out / day(month_end) AS availability
FROM (
    SELECT aircraft_registration, month_end, fresh_us FROM fresh
    UNION ALL SELECT aircraft_registration, last_day(calendar_date), 0 FROM activity
)
GROUP BY aircraft_registration, month_end
