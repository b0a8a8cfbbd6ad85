-- uses: live_readings
SELECT vehicle_id, position_time, sensor_id, message_id, customer_id, tire_position, sensor_index,
       pressure, temperature, alert_battery, conf
FROM live_readings
QUALIFY row_number() OVER (PARTITION BY vehicle_id, position_time, sensor_id
                           ORDER BY message_id, payload_no, slot_no) = 1
