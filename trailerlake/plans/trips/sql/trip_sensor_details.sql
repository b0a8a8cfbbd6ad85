-- uses: trip_positions
SELECT vehicle_id, begin_time, end_time, position_time, t.content.device_serial,
       s.index AS sensor_index, s.identifier AS sensor_id, s.pressure, s.temperature,
       p.index AS probe_index, p.temperature AS probe_temperature,
       a.index AS asset_index, a.id AS asset_id, a.tag AS asset_tag,
       coalesce(ebs.axle_load_sum_mean, 0) AS axle_load, diag.gnss_altitude AS altitude
FROM trip_positions
LEFT JOIN unnest(payload_tpm) AS receivers(t) ON true
LEFT JOIN unnest(t.content.sensors) AS slots(s) ON true
LEFT JOIN unnest(payload_wsn) AS networks(w) ON true
LEFT JOIN unnest(w.content.tes) AS probes(p) ON true
LEFT JOIN unnest(w.content.vid) AS assets(a) ON true
