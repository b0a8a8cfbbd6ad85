-- uses: bi_six_hourly_positions
SELECT DISTINCT vehicle_id, position_time, c.index AS compartment_index, c.state, c.mode,
       c.setpoint, c.supply_air_value, c.return_air_value,
       reefer.temperature[greatest(c.index + 1, 0)].state AS probe_state,
       reefer.temperature[greatest(c.index + 1, 0)].value AS probe_value,
       i.index AS input_index, i.state AS input_state,
       m.index AS maintenance_index, m.time AS maintenance_time
FROM bi_six_hourly_positions
LEFT JOIN unnest(payload_reefer) AS units(u) ON true
LEFT JOIN unnest(u.content.compartment) AS compartments(c) ON true
LEFT JOIN unnest(u.content.digital_input) AS inputs(i) ON true
LEFT JOIN unnest(u.content.maintenance) AS services(m) ON true
