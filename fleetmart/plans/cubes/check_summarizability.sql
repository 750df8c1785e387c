WITH steps (hierarchy, child, parent) AS (
    SELECT 'aircraft_model', aircraft_reg_code, aircraft_model FROM aircraft_lookup
    UNION ALL SELECT 'model_manufacturer', aircraft_model, manufacturer FROM aircraft_lookup
    UNION ALL SELECT 'person_airport', reporteur_id::VARCHAR, execution_place FROM logbook_orders
    UNION ALL SELECT 'person_role', reporteur_id::VARCHAR, reporteur_class FROM logbook_orders
)
SELECT hierarchy, child, count(DISTINCT parent) AS parent_count,
    if(parent_count = 0, 'not_complete', 'not_disjoint') AS problem
FROM steps
WHERE child IS NOT NULL
GROUP BY hierarchy, child
HAVING parent_count <> 1
UNION ALL SELECT 'measure', unnest(['dyr', 'tdr']), NULL, 'incompatible'
