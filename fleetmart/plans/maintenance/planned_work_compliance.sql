WITH places AS (
    SELECT work_package_id, min(execution_place) AS package_place FROM work_packages GROUP BY ALL
)
SELECT coalesce(execution_place, package_place) AS station, strftime(planned, '%Y-%m') AS month_id,
    count(*) AS order_count, sum(forecasted_man_hours)::BIGINT AS man_hours,
    count(*) FILTER (execution_date <= deadline) AS on_time,
    count(*) FILTER (execution_date > deadline) AS late,
    count(*) FILTER (execution_date IS NULL) AS not_done,
    avg(execution_date - planned) AS mean_slip_days
FROM forecasted_orders LEFT JOIN places USING (work_package_id)
GROUP BY ALL
