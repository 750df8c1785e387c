WITH verdicts (table_name, rule_names, broken) AS (
    SELECT 'flights',
        [
            'scheduled_order', 'actual_order', 'cancelled_stays', 'operated_leaves',
            'airports_differ'
        ],
        [
            scheduled_arrival <= scheduled_departure, actual_arrival <= actual_departure,
            cancelled AND actual_departure IS NOT NULL, NOT cancelled AND actual_departure IS NULL,
            departure_airport = arrival_airport
        ]
    FROM flights
    UNION ALL
    SELECT 'logbook_orders', ['repair_after_report', 'deferral_has_due'],
        [execution_date < reporting_date, is_deferred AND due IS NULL]
    FROM logbook_orders
    UNION ALL
    SELECT 'forecasted_orders', ['planned_in_time'], [planned > deadline] FROM forecasted_orders
)
SELECT table_name, rule_name, count(*) AS row_count,
    count(*) FILTER (is_broken IS NOT TRUE) AS passed_count, passed_count / row_count AS consistency
FROM (
    SELECT table_name, unnest(list_append(rule_names, 'all')) AS rule_name,
        unnest(list_append(broken, list_bool_or(broken))) AS is_broken
    FROM verdicts
)
GROUP BY table_name, rule_name
