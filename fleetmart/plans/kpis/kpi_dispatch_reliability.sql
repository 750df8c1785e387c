SELECT *, 100 * dy / nullif(cycles, 0) AS dyr, 100 * cn / nullif(cycles, 0) AS cnr,
    100 - 100 * (dy + cn) / nullif(cycles, 0) AS tdr, 10 * tdd / nullif(dy, 0) AS ad
FROM (
    SELECT model, month_id, sum(cycles)::BIGINT AS cycles, sum(cn)::BIGINT AS cn,
        sum(dy)::BIGINT AS dy, sum(tdd)::DECIMAL(18, 2) AS tdd
    FROM fleet_months
    WHERE flight_count > 0
    GROUP BY ALL
)
