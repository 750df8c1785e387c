WITH outages AS (
    SELECT * FROM event_rows WHERE end_time > start_time
),
-- A period starts wherever no earlier outage reaches.
period_starts AS (
    SELECT DISTINCT aircraft_registration, start_time AS period_start
    FROM outages AS this
    ANTI JOIN outages AS earlier ON earlier.aircraft_registration = this.aircraft_registration
        AND earlier.start_time < this.start_time AND earlier.end_time >= this.start_time
)
SELECT outages.aircraft_registration, period_start, max(end_time) AS period_end,
    count(*) AS event_count,
    (epoch_us(period_end) - epoch_us(period_start)) // 1000000 AS period_seconds,
    (sum(duration_seconds) - period_seconds)::BIGINT AS double_counted_seconds
FROM outages
ASOF JOIN period_starts ON period_starts.aircraft_registration = outages.aircraft_registration
    AND start_time >= period_start
GROUP BY 1, 2
