SELECT aircraft_registration, strftime(calendar_date, '%Y%m%d')::INT AS time_id,
    airport AS airport_id, scheduled, dos
FROM pieces
