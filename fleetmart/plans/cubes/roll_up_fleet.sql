SELECT
    ['aircraft', 'model', 'manufacturer', 'all'][
        bit_count(grouping(manufacturer, model, aircraft_registration)) + 1
    ] AS grain,
    manufacturer, model, aircraft_registration,
    count(*) FILTER (calendar_date = start_time::DATE) AS outages,
    coalesce(sum(dos) FILTER (scheduled = '1'), 0)::DECIMAL(18, 2) AS adoss,
    coalesce(sum(dos) FILTER (scheduled = '0'), 0)::DECIMAL(18, 2) AS adosu
FROM pieces JOIN aircraft USING (aircraft_registration)
GROUP BY ROLLUP (manufacturer, model, aircraft_registration)
