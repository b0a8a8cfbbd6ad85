-- uses: undelivered_positions, bi_six_hourly_positions, bi_vehicles
SELECT DISTINCT vehicle_id, device_name, position_time, external_id, vehicle_label,
       arg_max(own_release, (position_time, ingest_id))
           OVER (PARTITION BY vehicle_id, day, hour(position_time) // 6) AS release,
       head.payload_cause AS cause, latitude, longitude, odometro, diag.gnss_speed,
       (diag.power_source IS NOT FALSE)::INT AS power_source,
       if(diag.power_source IS FALSE, diag.battery_voltage, diag.vehicle_voltage) AS voltage,
       if(diag.power_source IS FALSE, diag.battery_charge_level * 20, NULL) AS charge_percent,
       tpm.nominal_pressure, ebs.axle_load_sum_mean, reefer.fuel_level
FROM undelivered_positions
SEMI JOIN bi_six_hourly_positions USING (ingest_id)
SEMI JOIN bi_vehicles USING (vehicle_id)
