SELECT aircraft_registration, strftime(reporting_date, '%Y%m%d')::INT AS time_id,
    execution_place AS airport_id, reporteur_id, reporteur_class
FROM logbook_orders
