SELECT ['day', 'month', 'year', 'all'][bit_count(grouping(year, month, day)) + 1] AS grain,
    year, month, day, coalesce(sum(flown), 0)::DECIMAL(18, 2) AS flight_hours,
    count(*) FILTER (NOT cancelled) AS cycles, count(*) FILTER (cancelled) AS cn,
    count(reported_delay) AS dy, 100 * dy / nullif(cycles, 0) AS dyr
FROM (
    SELECT *, year(calendar_date)::INT AS year, month(calendar_date)::INT AS month,
        day(calendar_date)::INT AS day
    FROM flight_rows
)
GROUP BY ROLLUP (year, month, day)
