-- uses: undelivered_positions, bi_daily_positions, bi_vehicles, odometer_state_merge
SELECT DISTINCT vehicle_id, device_name, position_time, external_id, vehicle_label, latitude,
       longitude, odometro, 100 * total_odometer AS total_metres,
       (diag.power_source IS TRUE)::INT AS power_source
FROM undelivered_positions
SEMI JOIN bi_daily_positions USING (ingest_id)
SEMI JOIN bi_vehicles USING (vehicle_id)
LEFT JOIN odometer_state_merge USING (vehicle_id)
