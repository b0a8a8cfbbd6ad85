-- uses: live_tire_payloads, live_readings
SELECT message_id, payload_no, vehicle_id, customer_id, position_time, latitude, longitude,
       min_pressure, max_temperature, coalesce(sensors, []) AS sensors
FROM live_tire_payloads
LEFT JOIN (
    SELECT message_id, payload_no, min(pressure) AS min_pressure,
           max(temperature) AS max_temperature,
           list(struct_pack(sensor_id, tire_position, pressure, temperature, alert_battery)
                ORDER BY temperature DESC NULLS LAST, slot_no) AS sensors
    FROM live_readings GROUP BY ALL
) USING (message_id, payload_no)
WHERE json_array_length(tpm, 'sensors') > 0
