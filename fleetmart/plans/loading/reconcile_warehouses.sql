WITH contributions AS (
    SELECT month_id, aircraft.aircraft_registration IS NOT NULL AS is_listed,
        model IS NOT NULL AND manufacturer IS NOT NULL
            AND (reporteur_id IS NULL OR person_id IS NOT NULL) AS is_described,
        unnest(['adoss', 'adosu', 'flight_hours', 'cycles', 'dy', 'tdd', 'cn', 'reports'])
            AS measure,
        unnest([adoss, adosu, flight_hours, cycles, dy, tdd, cn, reports]) AS total
    FROM activity
    LEFT JOIN aircraft USING (aircraft_registration)
    LEFT JOIN people ON person_id = reporteur_id
)
SELECT month_id, measure, coalesce(sum(total), 0)::DECIMAL(18, 2) AS in_sources,
    coalesce(sum(total) FILTER (is_listed), 0)::DECIMAL(18, 2) AS in_event_warehouse,
    coalesce(sum(total) FILTER (is_described), 0)::DECIMAL(18, 2) AS in_aggregate_warehouse
FROM contributions
GROUP BY ALL
