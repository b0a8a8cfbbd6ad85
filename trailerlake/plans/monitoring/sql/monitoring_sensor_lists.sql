-- uses: usable_positions, valid_slots
SELECT ingest_id, vehicle_id,
       if(tpm.device_serial >= 0, printf('%02x', tpm.device_serial), NULL) AS receiver,
       if(len(payload_tpm) > 0, coalesce(valid_tires, []), NULL) AS tires,
       if(len(payload_wsn) > 0,
          coalesce([{slot: a.index, id: a.id, tag: a.tag, battery_status: a.battery_status}
                    FOR a IN wsn.vid IF a.id > 0], []), NULL) AS assets,
       if(len(payload_wsn) > 0,
          coalesce([{slot: p.index + 1, temperature: p.temperature,
                     battery_status: p.battery_status} FOR p IN wsn.tes], []), NULL) AS probes,
       if(len(payload_wsn) > 0,
          coalesce([{slot: d.index, status: d.status, counter: d.counter,
                     battery_status: d.battery_status} FOR d IN wsn.dos], []), NULL) AS doors
FROM usable_positions
LEFT JOIN (
    SELECT ingest_id,
           list({tire_position: tire_position, sensor: printf('%02x', sensor_id),
                 pressure: pressure, temperature: temperature,
                 low_battery: (alert_battery IS NOT FALSE)::INT,
                 pressure_alert: (alert_pressure IS DISTINCT FROM 0)::INT,
                 temperature_alert: (alert_temp IS NOT FALSE)::INT,
                 config_error: (conf IS DISTINCT FROM 1)::INT} ORDER BY slot_no) AS valid_tires
    FROM valid_slots WHERE payload_no = 0 GROUP BY ingest_id
) USING (ingest_id)
