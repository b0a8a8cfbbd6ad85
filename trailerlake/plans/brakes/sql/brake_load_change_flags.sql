-- uses: brake_event_enrichment, load_changes
SELECT frame_id, vehicle_id, message_time, change_time,
       coalesce(message_time <= change_time, false) AS outdated
FROM brake_event_enrichment LEFT JOIN load_changes USING (vehicle_id)
WHERE vehicle_id IS NOT NULL
