WITH compared AS (
    SELECT departure_date, airport, abs(duration_seconds * 1000000 - seen_us) / 60e6 AS deviation
    FROM interruptions
    LEFT JOIN (SELECT flight_id, max(delay_us) AS seen_us FROM flight_rows GROUP BY ALL)
        USING (flight_id)
    WHERE kind = 'Delay'
)
SELECT strftime(departure_date, '%Y-%m') AS month_id, airport, count(*) AS row_count,
    count(deviation) AS compared_count, avg(deviation) AS mean_abs_error,
    avg((deviation <= 5)::INT) AS accuracy
FROM compared
GROUP BY ALL
