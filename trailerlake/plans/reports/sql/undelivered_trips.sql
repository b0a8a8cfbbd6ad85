-- uses: trip_summary, trip_ebs_summary, trip_power_climb_summary
-- uses: vehicle_dimension, partner_notices
-- Each trip with each device of its vehicle that hasn't delivered its reported begin.
SELECT device_name, vehicle_id, begin_time, end_time, reported_begin, external_id, vehicle_label,
       trip_mode, distance_km, load_average, brake_count, power_source, climb_m,
       partner_id, installed
FROM trip_summary
JOIN trip_ebs_summary USING (vehicle_id, begin_time)
JOIN trip_power_climb_summary USING (vehicle_id, begin_time)
JOIN vehicle_dimension d USING (vehicle_id)
WHERE NOT EXISTS (
    SELECT 1 FROM partner_notices n
    WHERE n.device_name = d.device_name AND n.position_time >= reported_begin)
