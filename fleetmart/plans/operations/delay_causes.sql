WITH causes AS (
    SELECT month_id,
        CASE
            WHEN delay_code IS NULL THEN 'none'
            WHEN regexp_full_match(delay_code, '[0-9]{2}') THEN delay_code
            ELSE 'invalid'
        END AS cause,
        count(*) AS delays, sum(delay)::DECIMAL(18, 2) AS delay_minutes
    FROM flight_rows
    WHERE reported_delay IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking::INT AS cause_rank,
    delay_minutes / sum(delay_minutes) OVER whole_month AS minutes_share,
    sum(delay_minutes) OVER ranking / sum(delay_minutes) OVER whole_month AS cumulative_share
FROM causes
WINDOW whole_month AS (PARTITION BY month_id),
    ranking AS (PARTITION BY month_id ORDER BY delay_minutes DESC, cause)
