WITH flags AS (
    SELECT 'flights' AS table_name, *, least(*COLUMNS(*)) AS whole_row
    FROM (SELECT COLUMNS(*) IS NOT NULL FROM flights)
    UNION ALL BY NAME
    SELECT 'maintenance_events' AS table_name, *, least(*COLUMNS(*)) AS whole_row
    FROM (SELECT COLUMNS(*) IS NOT NULL FROM maintenance_events)
    UNION ALL BY NAME
    SELECT 'logbook_orders' AS table_name, *, least(*COLUMNS(*)) AS whole_row
    FROM (SELECT COLUMNS(*) IS NOT NULL FROM logbook_orders)
    UNION ALL BY NAME
    SELECT 'aircraft_lookup' AS table_name, *, least(*COLUMNS(*)) AS whole_row
    FROM (SELECT COLUMNS(*) IS NOT NULL FROM aircraft_lookup)
)
SELECT table_name, if(flag = 'whole_row', '*', flag) AS column_name, count(*) AS row_count,
    count(*) FILTER (is_filled) AS filled_count, filled_count / row_count AS completeness
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (table_name)) INTO NAME flag VALUE is_filled)
GROUP BY 1, 2
