SELECT rtrim(outage.maintenance_id, ' ') AS maintenance_id, aircraft_registration, kind, start_time,
    attachments.maintenance_id IS NOT NULL AS matched, file_id
FROM maintenance_events AS outage
LEFT JOIN attachments ON rtrim(attachments.maintenance_id, ' ') = rtrim(outage.maintenance_id, ' ')
