-- uses: trip_positions, valid_slots
SELECT vehicle_id, begin_time, device_serial, device_position, sensor_id, sensor_index,
       tire_position,
       arg_min(pressure, n) AS first_pressure, arg_max(pressure, n) AS last_pressure,
       min(pressure) AS min_pressure, max(pressure) AS max_pressure,
       arg_min(temperature, n) AS first_temperature, arg_max(temperature, n) AS last_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       arg_max(nominal_pressure, n) AS nominal_pressure,
       arg_max(low_pressure_warning_thr, n) AS low_pressure_warning_thr,
       arg_max(low_pressure_alert_thr, n) AS low_pressure_alert_thr,
       arg_max(high_temperature_thr, n) AS high_temperature_thr,
       arg_max(alert_battery, n) AS alert_battery, arg_max(conf, n) AS conf
FROM (
    SELECT s.*, t.begin_time,
           row_number() OVER (ORDER BY s.position_time, payload_no, slot_no) AS n
    FROM trip_positions t JOIN valid_slots s USING (ingest_id)
    WHERE device_serial IS NOT NULL
)
GROUP BY ALL
