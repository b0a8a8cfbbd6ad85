-- uses: decoded_messages, live_readings
SELECT s.* EXCLUDE (first_message), max(m.position_time) AS vehicle_last_seen
FROM (
    SELECT customer_id, vehicle_id, sensor_id,
           last(tire_position ORDER BY message_id, payload_no, slot_no) AS tire_position,
           arg_min(position_time, message_id) AS first_seen, max(position_time) AS last_seen,
           arg_min(position_time, message_id) FILTER (alert_battery) AS first_battery_alert,
           min(message_id) AS first_message
    FROM live_readings GROUP BY ALL
) s
JOIN decoded_messages m USING (customer_id, vehicle_id)
WHERE route = 'TRAILER' AND m.message_id >= first_message
GROUP BY ALL
