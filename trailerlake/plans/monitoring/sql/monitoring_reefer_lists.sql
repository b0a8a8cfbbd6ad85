-- uses: usable_positions
SELECT ingest_id, vehicle_id, reefer.fuel_level, reefer.time_engine,
       reefer.reefer_battery_voltage, reefer.reefer_alarm_number,
       coalesce([{rank: (n - 1)::INT, state: c.state, mode: c.mode, setpoint: c.setpoint,
                  probe_state: reefer.temperature[n].state,
                  probe_value: reefer.temperature[n].value,
                  supply_air_value: c.supply_air_value, return_air_value: c.return_air_value}
                 FOR c, n IN reefer.compartment], []) AS compartments,
       coalesce([{rank: (n - 1)::INT, state: i.state} FOR i, n IN reefer.digital_input], [])
           AS inputs,
       coalesce([{rank: (n - 1)::INT, 'time': m.time} FOR m, n IN reefer.maintenance], [])
           AS maintenance
FROM usable_positions
WHERE len(payload_reefer) > 0
