SELECT aircraft_registration, month_id, adis,
    flight_hours / nullif(adis, 0) AS du, cycles / nullif(adis, 0) AS dc,
    100 * dy / nullif(cycles, 0) AS dyr, 100 * cn / nullif(cycles, 0) AS cnr,
    100 - 100 * (dy + cn) / nullif(cycles, 0) AS tdr, 10 * tdd / nullif(dy, 0) AS ad,
    1000 * reports / nullif(flight_hours, 0) AS rrh, 100 * reports / nullif(cycles, 0) AS rrc,
    1000 * pireps / nullif(flight_hours, 0) AS prrh, 100 * pireps / nullif(cycles, 0) AS prrc
FROM fleet_months
