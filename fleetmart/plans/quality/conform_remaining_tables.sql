WITH offered AS (
    SELECT 'logbook' AS table_name, aircraft_registration, execution_place AS airport_id,
        reporteur_id, reporteur_class
    FROM logbook_orders
    UNION ALL BY NAME
    SELECT 'maintenance' AS table_name, aircraft_registration, airport AS airport_id FROM pieces
    UNION ALL BY NAME SELECT 'people' AS table_name, person_id, airport FROM people
    UNION ALL BY NAME
    SELECT 'logbook_reporting' AS table_name, aircraft_registration, reporteur_id AS person_id,
        count(*) AS counter
    FROM report_rows
    GROUP BY aircraft_registration, month_id, reporteur_id
),
judged AS (
    SELECT table_name,
        list_filter([
            if(length(rtrim(aircraft_registration, ' ')) > 6,
                ['aircraft_registration', aircraft_registration], NULL),
            if(length(rtrim(airport_id, ' ')) > 3, ['airport_id', airport_id], NULL),
            if(length(rtrim(airport, ' ')) > 3, ['airport', airport], NULL),
            if(length(person_id::VARCHAR) > 6, ['person_id', person_id::VARCHAR], NULL),
            if(counter > 99, ['counter', counter::VARCHAR], NULL),
            if(reporteur_id NOT BETWEEN -32768 AND 32767,
                ['reporteur_id', reporteur_id::VARCHAR], NULL),
            if(reporteur_class NOT IN ('PIREP', 'MAREP'),
                ['reporteur_class', reporteur_class], NULL)
        ], lambda fault: fault IS NOT NULL) AS faults
    FROM offered
)
SELECT table_name, fault[1] AS column_name, fault[2] AS bad_value, count(*) AS row_count
FROM (SELECT table_name, unnest(faults) AS fault FROM judged)
GROUP BY ALL
UNION ALL
SELECT table_name, '*', NULL, count(*) FILTER (len(faults) = 0)
FROM (SELECT unnest(['logbook', 'maintenance', 'people', 'logbook_reporting']) AS table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
