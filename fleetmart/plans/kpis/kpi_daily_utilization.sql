SELECT *, flight_hours / nullif(adis, 0) AS du, cycles / nullif(adis, 0) AS dc
FROM (
    SELECT model, year, sum(flight_hours)::DECIMAL(18, 2) AS flight_hours,
        sum(cycles)::BIGINT AS cycles, sum(adis)::DECIMAL(18, 2) AS adis
    FROM fleet_months
    GROUP BY ALL
)
