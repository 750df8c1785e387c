SELECT aircraft_registration, strftime(scheduled_departure, '%Y-%m') AS month_id, kind,
    count(*) AS slot_count, count(*) FILTER (table_name = 'slots') AS parent_only_count,
    sum(greatest(epoch_us(scheduled_arrival) - epoch_us(scheduled_departure), 0)) / 3600e6
        AS booked_hours
FROM slot_rows
GROUP BY ALL
