-- The tables that the SQL definitions of the jobs share.
-- Amounts are rounded half away from zero in whole microseconds, and only then scaled.
WITH aircraft AS (
    SELECT aircraft_reg_code AS aircraft_registration, manufacturer_serial_number AS serial_number,
        aircraft_model AS model, manufacturer
    FROM aircraft_lookup
    WHERE aircraft_reg_code IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY aircraft_reg_code)
),
people AS (
    SELECT reporteur_id AS person_id, execution_place AS airport,
        left(reporteur_class, 1) AS role, reporting_date AS last_report_date
    FROM logbook_orders
    WHERE reporteur_class IN ('PIREP', 'MAREP')
    QUALIFY row_number() OVER (
        PARTITION BY reporteur_id
        ORDER BY reporting_date DESC, work_order_id DESC NULLS LAST,
            execution_place DESC NULLS LAST, reporteur_class DESC
    ) = 1
),
flight_rows AS (
    SELECT *, scheduled_departure::DATE AS calendar_date,
        strftime(scheduled_departure, '%Y-%m') AS month_id,
        epoch_us(actual_arrival) - epoch_us(actual_departure) AS flown_us,
        epoch_us(actual_departure) - epoch_us(scheduled_departure) AS delay_us,
        (sign(flown_us) * ((abs(flown_us) + 18000000) // 36000000) * 0.01)::DECIMAL(12, 2) AS flown,
        (sign(delay_us) * ((abs(delay_us) + 300000) // 600000) * 0.01)::DECIMAL(12, 2) AS delay,
        CASE WHEN delay BETWEEN 15 AND 360 THEN delay END AS reported_delay
    FROM flights
),
event_rows AS (
    SELECT *, start_time + to_seconds(duration_seconds) AS end_time,
        CASE
            WHEN kind IN ('Maintenance', 'Revision') THEN '1'
            WHEN kind IN ('Delay', 'Safety', 'AircraftOnGround') THEN '0'
        END AS scheduled
    FROM maintenance_events
),
pieces AS (
    SELECT *, midnight::DATE AS calendar_date, strftime(midnight, '%Y-%m') AS month_id,
        epoch_us(least(end_time, midnight + INTERVAL 1 DAY))
            - epoch_us(greatest(start_time, midnight)) AS piece_us,
        ((piece_us + 432000000) // 864000000 * 0.01)::DECIMAL(12, 2) AS dos
    FROM (
        SELECT *, unnest(generate_series(start_time::DATE, end_time, INTERVAL 1 DAY)) AS midnight
        FROM event_rows
        WHERE end_time >= start_time
    )
    WHERE midnight < end_time OR duration_seconds = 0
),
report_rows AS (
    SELECT *, strftime(reporting_date, '%Y-%m') AS month_id FROM logbook_orders
),
slot_rows AS (
    SELECT 'slots' AS table_name, * FROM slots
    UNION ALL BY NAME SELECT 'flights' AS table_name, * FROM flights
    UNION ALL BY NAME SELECT 'maintenance_slots' AS table_name, * FROM maintenance_slots
),
-- What each flight, outage piece and report adds to the measures; null for those of other facts.
activity AS (
    SELECT aircraft_registration, calendar_date, month_id, flown AS flight_hours,
        (cancelled IS FALSE)::INT AS cycles, (cancelled IS TRUE)::INT AS cn,
        (reported_delay IS NOT NULL)::INT AS dy, coalesce(reported_delay, 0) AS tdd
    FROM flight_rows
    UNION ALL BY NAME
    SELECT aircraft_registration, calendar_date, month_id,
        if(scheduled = '1', dos, 0) AS adoss, if(scheduled = '0', dos, 0) AS adosu
    FROM pieces
    UNION ALL BY NAME
    SELECT aircraft_registration, reporting_date AS calendar_date, month_id, reporteur_id,
        1 AS reports, (reporteur_class = 'PIREP')::INT AS pireps,
        (reporteur_class = 'MAREP')::INT AS mareps
    FROM report_rows
),
aircraft_days AS (
    SELECT aircraft_registration, calendar_date,
        coalesce(sum(COLUMNS('^(flight_hours|tdd|adoss|adosu)$')), 0)::DECIMAL(18, 2),
        coalesce(sum(COLUMNS('^(cycles|cn|dy)$')), 0)::BIGINT
    FROM activity
    WHERE reports IS NULL
    GROUP BY aircraft_registration, calendar_date
),
aircraft_months AS (
    SELECT *, left(month_id, 4)::INT AS year,
        (day(last_day((month_id || '-01')::DATE)) - adoss - adosu)::DECIMAL(18, 2) AS adis
    FROM (
        SELECT aircraft_registration, month_id,
            count(cycles) AS flight_count, count(adoss) AS piece_count,
            coalesce(sum(COLUMNS('^(flight_hours|tdd|adoss|adosu)$')), 0)::DECIMAL(18, 2),
            coalesce(sum(COLUMNS('^(cycles|cn|dy|reports|pireps|mareps)$')), 0)::BIGINT
        FROM activity
        GROUP BY aircraft_registration, month_id
    )
),
fleet_months AS (
    SELECT * REPLACE (
        coalesce(model, 'UNKNOWN') AS model, coalesce(manufacturer, 'UNKNOWN') AS manufacturer
    )
    FROM aircraft_months JOIN aircraft USING (aircraft_registration)
),
lifetime AS (
    SELECT aircraft_registration, model, sum(flown)::DECIMAL(18, 2) AS total_flight_hours,
        count(*) FILTER (NOT cancelled) AS total_departures
    FROM flight_rows JOIN aircraft USING (aircraft_registration)
    GROUP BY ALL
),
deciding_changes AS (
    SELECT * FROM flight_changes
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY change_id DESC) = 1
),
file_lines AS (
    SELECT file_name, line_id,
        [nullif(trim(field, ' '), '') FOR field IN string_split(line_text, ',')] AS fields,
        first_value(len(string_split(line_text, ','))) OVER in_file AS header_width
    FROM fleet_files
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)
    QUALIFY row_number() OVER in_file > 1
),
lookup_lines AS (
    SELECT file_name, line_id, header_width, fields[1] AS aircraft_registration,
        if(header_width = 4, fields[2], NULL) AS serial_number,
        fields[-2] AS model, fields[-1] AS manufacturer
    FROM file_lines
    WHERE ends_with(file_name, 'lookup.csv') AND header_width IN (3, 4)
        AND len(fields) = header_width AND fields[1] IS NOT NULL
),
master_lines AS (
    SELECT file_name, upper(maker[1]) || maker[2:] AS manufacturer,
        fields[1] AS serial_number, fields[2] AS model
    FROM (
        SELECT *, regexp_extract(file_name, '(^|/)aircraft_([a-z]+)_master\.csv\.csv$', 2) AS maker
        FROM file_lines
    )
    WHERE maker <> '' AND len(fields) = 2 AND list_count(fields) = 2
)
