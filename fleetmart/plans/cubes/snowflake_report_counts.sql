SELECT year(reporting_date)::INT AS year, manufacturer, airport, role,
    count(*) AS reports, count(DISTINCT person_id) AS reporters
FROM logbook_orders
JOIN aircraft USING (aircraft_registration)
JOIN people ON person_id = reporteur_id
GROUP BY ALL
