WITH periods AS (
    SELECT aircraft_registration, scheduled_departure AS slot_start, scheduled_arrival AS slot_end,
        count(*) AS copies
    FROM slot_rows
    WHERE scheduled_arrival > scheduled_departure AND cancelled IS NOT TRUE
    GROUP BY ALL
)
SELECT this.*, (sum(other.copies) - 1)::BIGINT AS clash_count
FROM periods AS this
JOIN periods AS other ON other.aircraft_registration = this.aircraft_registration
    AND other.slot_start < this.slot_end AND this.slot_start < other.slot_end
GROUP BY ALL
HAVING clash_count > 0
