-- uses: bi_six_hourly_positions
SELECT DISTINCT vehicle_id, position_time, a.index AS asset_index, a.id AS asset_id,
       a.tag AS asset_tag, a.battery_status AS asset_battery, p.index AS probe_index,
       p.temperature AS probe_temperature, p.battery_status AS probe_battery,
       d.index AS door_index, d.status AS door_status, d.counter AS door_counter,
       d.battery_status AS door_battery
FROM bi_six_hourly_positions
LEFT JOIN unnest(payload_wsn) AS networks(w) ON true
LEFT JOIN unnest(w.content.vid) AS assets(a) ON true
LEFT JOIN unnest(w.content.tes) AS probes(p) ON true
LEFT JOIN unnest(w.content.dos) AS doors(d) ON true
