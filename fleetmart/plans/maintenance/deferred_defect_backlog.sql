WITH snapshots AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(reporting_date)), max(reporting_date), INTERVAL 1 MONTH
    ))) AS snapshot_date
    FROM logbook_orders
)
SELECT snapshot_date, aircraft_registration, mel, count(*) AS open_orders,
    count(*) FILTER (due < snapshot_date) AS overdue_orders,
    (snapshot_date - min(reporting_date))::INT AS oldest_days
FROM logbook_orders JOIN snapshots ON reporting_date <= snapshot_date
WHERE is_deferred AND (execution_date IS NULL OR execution_date > snapshot_date)
GROUP BY snapshot_date, aircraft_registration, mel
