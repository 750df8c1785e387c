WITH exposure AS (
    SELECT model, sum(flight_hours) AS model_hours FROM fleet_months GROUP BY ALL
),
failed AS (
    SELECT * REPLACE (coalesce(model, 'UNKNOWN') AS model)
    FROM event_rows JOIN aircraft USING (aircraft_registration)
    WHERE scheduled = '0'
)
SELECT model, subsystem, count(*) AS failures,
    count(DISTINCT aircraft_registration) AS aircraft_affected,
    coalesce(model_hours, 0) / failures AS hours_between_failures,
    avg(duration_seconds) FILTER (duration_seconds >= 0) / 3600 AS mean_repair_hours
FROM failed LEFT JOIN exposure USING (model)
GROUP BY model, subsystem, model_hours
