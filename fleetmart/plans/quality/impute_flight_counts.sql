WITH operated AS (
    SELECT *, avg(passengers) OVER (PARTITION BY departure_airport, arrival_airport) AS usual_load,
        median(cabin_crew::DOUBLE) OVER (PARTITION BY aircraft_registration) AS usual_crew
    FROM flights
    WHERE NOT cancelled
)
SELECT flight_id, aircraft_registration, coalesce(passengers, usual_load) AS passengers,
    coalesce(cabin_crew, usual_crew) AS cabin_crew,
    coalesce(flight_crew, 2)::SMALLINT AS flight_crew,
    passengers IS NULL AND usual_load IS NOT NULL AS passengers_imputed,
    cabin_crew IS NULL AND usual_crew IS NOT NULL AS cabin_crew_imputed,
    flight_crew IS NULL AS flight_crew_imputed
FROM operated
