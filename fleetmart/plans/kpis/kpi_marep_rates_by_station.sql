WITH exposure AS (
    SELECT model, sum(flight_hours) AS model_hours, sum(cycles) AS model_cycles
    FROM fleet_months
    GROUP BY ALL
),
filed AS (
    SELECT airport, coalesce(model, 'UNKNOWN') AS model, count(*) AS mareps
    FROM logbook_orders
    JOIN aircraft USING (aircraft_registration)
    JOIN people ON person_id = reporteur_id
    WHERE reporteur_class = 'MAREP'
    GROUP BY ALL
)
SELECT airport, model, mareps, 1000 * mareps / nullif(model_hours, 0) AS mrrh,
    100 * mareps / nullif(model_cycles, 0) AS mrrc
FROM filed JOIN exposure USING (model)
