WITH sole_holders AS (
    SELECT * FROM aircraft QUALIFY count(serial_number) OVER (PARTITION BY serial_number) = 1
)
SELECT serial_number, month_id, count(*) AS flight_count, count(*) FILTER (NOT cancelled) AS cycles
FROM flight_rows JOIN sole_holders USING (aircraft_registration)
GROUP BY ALL
