SELECT aircraft_registration, month_id,
    (sum(cycles) FILTER (model IS NOT NULL))::BIGINT AS total_operations,
    (sum(reports) FILTER (model IS NOT NULL))::BIGINT AS total_logbook_count,
    (sum(adoss + adosu) FILTER (model IS NOT NULL))::DECIMAL(18, 2) AS ados
FROM activity JOIN aircraft USING (aircraft_registration)
GROUP BY ALL
