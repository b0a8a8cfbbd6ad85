-- uses: trip_positions, trip_stop_move_episodes
SELECT DISTINCT vehicle_id, position_time, day AS trip_day, episode,
       p.index AS probe_index, p.temperature, p.battery_status
FROM trip_positions
JOIN trip_stop_move_episodes USING (vehicle_id, position_time)
LEFT JOIN unnest(payload_wsn) AS networks(w) ON true
LEFT JOIN unnest(w.content.tes) AS probes(p) ON true
