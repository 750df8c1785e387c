WITH described AS (
    SELECT aircraft_registration FROM aircraft WHERE model IS NOT NULL AND manufacturer IS NOT NULL
),
utilization AS (
    SELECT calendar_date, strftime(calendar_date, '%Y-%m') AS month_id,
        aircraft_registration IN (FROM described) AS is_loaded
    FROM aircraft_days
),
reporting AS (
    SELECT month_id,
        aircraft_registration IN (FROM described)
            AND reporteur_id IN (SELECT person_id FROM people) AS is_loaded
    FROM (SELECT DISTINCT aircraft_registration, month_id, reporteur_id FROM report_rows)
),
fact_rows AS (
    SELECT 'aircraft_utilization' AS table_name, month_id, is_loaded FROM utilization
    UNION ALL SELECT 'logbook_reporting', month_id, is_loaded FROM reporting
),
offered AS (
    FROM fact_rows
    UNION ALL SELECT 'aircraft', NULL, aircraft_registration IN (FROM described) FROM aircraft
    UNION ALL
    SELECT 'people', NULL, bool_or(reporteur_class IN ('PIREP', 'MAREP'))
    FROM logbook_orders GROUP BY reporteur_id
    UNION ALL SELECT 'days', NULL, true FROM utilization WHERE is_loaded GROUP BY calendar_date
    UNION ALL SELECT 'months', NULL, true FROM fact_rows WHERE is_loaded GROUP BY month_id
)
SELECT table_name, month_id, count(*) FILTER (is_loaded) AS loaded_rows,
    count(*) FILTER (NOT is_loaded) AS rejected_rows
FROM offered
GROUP BY ALL
