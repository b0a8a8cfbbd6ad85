-- uses: live_tire_payloads
SELECT message_id, payload_no, slot_no, vehicle_id, customer_id, position_time,
       (slot ->> 'identifier')::BIGINT AS sensor_id, (slot ->> 'index')::INT AS sensor_index,
       CASE WHEN receiver BETWEEN 1 AND 3 AND sensor_index BETWEEN 0 AND 11
            THEN printf('0x%02X', 64 * (receiver - 1) + 16 * (sensor_index // 4) + sensor_index % 4)
            END AS tire_position,
       (slot ->> 'pressure')::BIGINT AS pressure, (slot ->> 'temperature')::INT AS temperature,
       (slot ->> 'alert_battery')::BOOLEAN AS alert_battery, (slot ->> 'conf')::INT AS conf
FROM (
    SELECT *, (tpm ->> 'device_position')::INT AS receiver,
           unnest(json_extract(tpm, '$.sensors[*]')) AS slot,
           unnest(range(json_array_length(tpm, 'sensors')::INT)) AS slot_no
    FROM live_tire_payloads
)
WHERE (slot ->> 'status') = 'activated' AND (slot ->> 'com') = '2'
  AND sensor_id > 0 AND sensor_id < 4294967293
