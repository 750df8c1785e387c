WITH loads AS (
    SELECT 'flights' AS table_name, aircraft_registration, loaded_at FROM flights
    UNION ALL SELECT 'maintenance_events', aircraft_registration, loaded_at FROM maintenance_events
    UNION ALL SELECT 'logbook_orders', aircraft_registration, loaded_at FROM logbook_orders
),
aged AS (
    SELECT *, greatest(epoch_us(TIMESTAMP '2024-08-01') - epoch_us(loaded_at), 0) / 86400e6 AS age
    FROM loads
)
SELECT table_name, aircraft_registration, count(*) AS row_count, max(loaded_at) AS last_loaded_at,
    avg(age) AS mean_age_days, avg(1 / (1 + 0.1 * age)) AS timeliness
FROM aged
GROUP BY ALL
