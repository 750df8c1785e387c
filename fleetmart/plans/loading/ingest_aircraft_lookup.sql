SELECT if(aircraft_reg_code IS NULL, 'no_registration', 'accepted') AS outcome,
    count(*) AS row_count, count(DISTINCT aircraft_reg_code) AS aircraft_count
FROM aircraft_lookup
GROUP BY ALL
