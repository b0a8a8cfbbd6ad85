-- uses: usable_positions
SELECT ingest_id, 1 AS source, vehicle_id, (diag.power_source IS TRUE)::INT AS state,
       diag.vehicle_voltage AS voltage, NULL::INT AS charge_percent, NULL::INT AS charge_state,
       NULL::INT AS temperature
FROM usable_positions WHERE head.session_number IS NOT NULL
UNION ALL
SELECT ingest_id, 0, vehicle_id, (diag.power_source IS FALSE)::INT, diag.battery_voltage,
       diag.battery_charge_level * 20, diag.battery_charge_state,
       if(diag.battery_temperature > -50, diag.battery_temperature, NULL)
FROM usable_positions WHERE head.session_number IS NOT NULL
