SELECT aircraft_registration, month_id, reporteur_id AS person_id, count(*) AS counter
FROM report_rows
GROUP BY ALL
