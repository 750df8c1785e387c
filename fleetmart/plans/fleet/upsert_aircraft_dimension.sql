WITH delivered AS (
    SELECT * FROM lookup_lines
    WHERE model IS NOT NULL AND manufacturer IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY aircraft_registration)
)
SELECT aircraft_registration, coalesce(delivered.model, aircraft.model) AS model,
    coalesce(delivered.manufacturer, aircraft.manufacturer) AS manufacturer,
    CASE
        WHEN aircraft.aircraft_registration IS NULL THEN 'inserted'
        WHEN line_id IS NULL THEN 'unchanged'
        WHEN delivered.model = aircraft.model
            AND delivered.manufacturer = aircraft.manufacturer THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM aircraft FULL JOIN delivered USING (aircraft_registration)
