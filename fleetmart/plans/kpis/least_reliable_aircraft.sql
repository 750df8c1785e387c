SELECT model, month_id,
    row_number() OVER (
        PARTITION BY model, month_id
        ORDER BY (dy + cn) / cycles DESC, cycles DESC, aircraft_registration
    )::INT AS worst_rank,
    aircraft_registration, cycles, 100 - 100 * (dy + cn) / cycles AS tdr
FROM fleet_months
WHERE cycles >= 10
QUALIFY worst_rank <= 3
