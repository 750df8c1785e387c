SELECT DISTINCT calendar_date, strftime(calendar_date, '%Y%m%d')::INT AS time_id,
    day(calendar_date)::INT AS day, month(calendar_date)::INT AS month,
    year(calendar_date)::INT AS year, month_id
FROM activity
