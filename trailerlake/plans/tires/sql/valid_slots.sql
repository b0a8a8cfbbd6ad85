-- uses: usable_positions
-- Each valid tire slot of each position, with the fields of its payload.
SELECT * EXCLUDE (sensors, index, identifier), index AS sensor_index, identifier AS sensor_id,
       CASE WHEN device_position BETWEEN 1 AND 3 AND index BETWEEN 0 AND 11
            THEN printf('0x%02X', 64 * (device_position - 1) + 16 * (index // 4) + index % 4)
            END AS tire_position
FROM (
    SELECT *, unnest(sensors, max_depth := 2), unnest(range(len(sensors)))::INT AS slot_no
    FROM (
        SELECT ingest_id, vehicle_id, customer_id, position_time,
               unnest([t.content FOR t IN payload_tpm], max_depth := 2),
               unnest(range(len(payload_tpm)))::INT AS payload_no
        FROM usable_positions
    )
)
WHERE status = 'activated' AND com = 2 AND identifier > 0 AND identifier < 4294967293
