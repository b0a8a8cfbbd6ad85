-- uses: brake_events, usable_positions
SELECT frame_id, message_time, vehicle_id, customer_id, ebs.axle_load_sum_mean AS load_kg,
       ebs.abs_active_towing_counter AS abs_towing, ebs.abs_active_towed_counter AS abs_towed,
       CASE WHEN vehicle_id IS NULL THEN NULL
            WHEN ebs.wheel_based_speed_towing_mean <> 0 AND ebs.wheel_based_speed_towed_mean <> 0
            THEN (ebs.wheel_based_speed_towing_mean / ebs.wheel_based_speed_towed_mean - 1) * 100
            ELSE 0 END AS towing_diff_pct
FROM brake_events e
LEFT JOIN (
    SELECT p.* FROM usable_positions p JOIN vehicles USING (vehicle_id)
    WHERE list_contains(services, 'WEB_OPC_BPSPRC') AND max_load_kg > 0
    QUALIFY row_number() OVER (PARTITION BY head.owner_id, head.session_number, position_time
                               ORDER BY data_insert DESC, ingest_id DESC) = 1
) ON head.owner_id = unit_id AND head.session_number = e.session_number
     AND position_time = message_time AND ebs.axle_load_sum_mean > 0
