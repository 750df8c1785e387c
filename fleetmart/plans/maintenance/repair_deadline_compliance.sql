WITH judged AS (
    SELECT *,
        CASE
            WHEN execution_date IS NULL THEN 'not_done'
            WHEN execution_date < reporting_date THEN 'misdated'
            WHEN due IS NULL THEN 'no_deadline'
            WHEN execution_date > due THEN 'late'
            ELSE 'on_time'
        END AS verdict
    FROM report_rows
)
SELECT mel, month_id, count(*) AS fault_count,
    count(*) FILTER (verdict = 'on_time') AS on_time, count(*) FILTER (verdict = 'late') AS late,
    count(*) FILTER (verdict = 'no_deadline') AS no_deadline,
    count(*) FILTER (verdict = 'not_done') AS not_done,
    count(*) FILTER (verdict = 'misdated') AS misdated,
    avg(execution_date - reporting_date) FILTER (verdict <> 'misdated') AS mean_days_to_repair
FROM judged
GROUP BY ALL
