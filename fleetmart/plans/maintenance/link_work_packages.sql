SELECT work_order_id, aircraft_registration, kind, job.work_package_id, job.execution_date,
    job.execution_place, package.work_package_id IS NOT NULL AS matched,
    package.execution_date AS package_date, package.execution_place AS package_place
FROM (FROM forecasted_orders UNION ALL BY NAME FROM logbook_orders) AS job
LEFT JOIN work_packages AS package USING (work_package_id)
