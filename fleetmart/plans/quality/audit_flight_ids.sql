WITH ids AS (
    SELECT *, flight_id LIKE '______-___-___-____-______' AS is_well_formed FROM flights
),
id_fields AS (
    SELECT flight_id, aircraft_registration,
        unnest(['date', 'origin', 'destination', 'number', 'registration']) AS problem,
        unnest([
            flight_id[1:6], flight_id[8:10], flight_id[12:14], flight_id[16:19], flight_id[21:26]
        ]) AS found,
        unnest([
            strftime(scheduled_departure, '%d%m%y'), departure_airport, arrival_airport, NULL,
            aircraft_registration
        ]) AS expected
    FROM ids
    WHERE is_well_formed
)
SELECT * FROM id_fields
WHERE coalesce(found <> expected, NOT regexp_full_match(found, '[0-9]{4}'))
UNION ALL
SELECT flight_id, aircraft_registration, 'layout', NULL, NULL FROM ids WHERE NOT is_well_formed
