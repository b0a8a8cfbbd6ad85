-- uses: brake_events, brake_event_enrichment, brake_load_change_flags
SELECT frame_id, vehicle_id, message_time, brake_time, pressure_bar, load_kg / 1000 AS load_t,
       (speed_end - speed_begin) * (1 + towing_diff_pct / 100) / 3.6 AS speed_change,
       speed_average * duration_s / 3.6 AS distance_m,
       speed_change / nullif(duration_s, 0) / 9.81 AS deceleration_g,
       retarder_s / nullif(duration_s, 0) AS retarder_share,
       altitude_change / nullif(distance_m, 0) AS slope, -deceleration_g - slope AS brake
FROM brake_events
JOIN brake_event_enrichment USING (frame_id, message_time)
JOIN brake_load_change_flags USING (frame_id, message_time, vehicle_id)
JOIN vehicles USING (vehicle_id)
WHERE NOT outdated AND duration_s < 25 AND speed_begin > 10 AND speed_end <> speed_begin
  AND abs_towing = 0 AND load_kg > 0 AND load_kg < 40000
  AND if(low_load = 1, 2 * load_kg >= max_load_kg, true)
