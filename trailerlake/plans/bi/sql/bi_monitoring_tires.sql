-- uses: bi_six_hourly_positions, valid_slots
SELECT DISTINCT vehicle_id, position_time, tire_position, sensor_id, pressure, mode,
       (alert_battery IS TRUE)::INT AS low_battery, (alert_temp IS TRUE)::INT AS temperature_alert,
       (alert_pressure IS NOT DISTINCT FROM 1)::INT AS pressure_alert,
       (conf IS NOT DISTINCT FROM 1)::INT AS config_error
FROM valid_slots SEMI JOIN bi_six_hourly_positions USING (ingest_id)
