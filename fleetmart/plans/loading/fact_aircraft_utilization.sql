SELECT aircraft_registration, calendar_date, adoss AS scheduled_out_of_service,
    adosu AS unscheduled_out_of_service, flight_hours, cycles AS flight_cycles, dy AS delays,
    tdd AS delayed_minutes, cn AS cancellations
FROM aircraft_days
