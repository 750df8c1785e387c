SELECT table_name, strftime(scheduled_departure, '%Y-%m') AS month_id,
    CASE
        WHEN kind NOT IN ('Flight', 'Maintenance', 'Buffer', 'Spare') THEN 'bad_kind'
        WHEN NOT regexp_full_match(delay_code, '[0-9]{2}') THEN 'bad_delay_code'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS row_count,
    min(scheduled_departure) AS first_departure, max(scheduled_departure) AS last_departure
FROM slot_rows
GROUP BY ALL
