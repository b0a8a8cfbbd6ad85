-- uses: usable_positions, vehicle_dimension, partner_notices, position_releases
-- Each position with each installed device of its vehicle that hasn't delivered its time.
SELECT p.*, own_release, device_name, partner_id, external_id, vehicle_label
FROM usable_positions p
JOIN vehicle_dimension d USING (vehicle_id)
LEFT JOIN position_releases USING (ingest_id)
WHERE installed AND NOT EXISTS (
    SELECT 1 FROM partner_notices n
    WHERE n.device_name = d.device_name AND n.position_time >= p.position_time)
