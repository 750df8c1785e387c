SELECT person_id, airport, role, last_report_date FROM people
