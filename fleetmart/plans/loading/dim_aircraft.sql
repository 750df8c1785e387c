SELECT aircraft_registration, model, aircraft.manufacturer, count(*) AS line_count,
    count(DISTINCT [listed.aircraft_model, listed.manufacturer]) > 1 AS has_conflict
FROM aircraft JOIN aircraft_lookup AS listed ON aircraft_reg_code = aircraft_registration
GROUP BY ALL
