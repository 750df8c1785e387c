WITH RECURSIVE claims AS (
    SELECT aircraft_reg_code AS member, manufacturer_serial_number AS serial_number
    FROM aircraft_lookup WHERE aircraft_reg_code IS NOT NULL
    UNION
    SELECT fields[1], fields[2] FROM file_lines
    WHERE ends_with(file_name, 'registry_lookup.csv') AND len(fields) = 4 AND fields[1] IS NOT NULL
),
reached AS (
    SELECT member AS aircraft_registration, member FROM claims
    UNION
    SELECT aircraft_registration, other.member
    FROM reached JOIN claims USING (member) JOIN claims AS other USING (serial_number)
)
SELECT aircraft_registration, min(member) AS group_id,
    count(DISTINCT member) AS registration_count, count(DISTINCT serial_number) AS serial_count
FROM reached JOIN claims USING (member)
GROUP BY ALL
