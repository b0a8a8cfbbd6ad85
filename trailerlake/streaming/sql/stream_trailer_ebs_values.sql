-- uses: first_messages
SELECT vehicle_id, position_time, complete,
       if(complete, (ebs ->> 'axle_load_sum_mean')::INT, 0) AS load_kg,
       if(complete, (ebs ->> 'abs_active_towing_counter')::INT, 0) AS abs_towing,
       if(complete, (ebs ->> 'abs_active_towed_counter')::INT, 0) AS abs_towed,
       (complete AND (ebs ->> 'vdc_active_towed_counter')::INT > 0)::INT AS lateral_flag,
       (abs_towed >= 2)::INT AS harsh_brake_flag,
       if(complete AND towing <> 0 AND towed <> 0, (towing / towed - 1) * 100, 0)
           AS towing_diff_pct,
       coalesce((ebs ->> 'vhdr_vehicle_distance')::INT, 0) AS vehicle_distance
FROM (
    SELECT *, data -> '$.payload_ebs[0].content' AS ebs,
           (ebs ->> 'wheel_based_speed_towing_mean')::DOUBLE AS towing,
           (ebs ->> 'wheel_based_speed_towed_mean')::DOUBLE AS towed,
           list_count(json_extract_string(ebs, [
               'axle_load_sum_min', 'axle_load_sum_max', 'axle_load_sum_mean', 'lateral_acc_min',
               'lateral_acc_max', 'wheel_based_speed_towing_mean', 'wheel_based_speed_towed_mean',
               'abs_active_towing_counter', 'abs_active_towed_counter', 'vdc_active_towing_counter',
               'vdc_active_towed_counter', 'yc_system_counter', 'rop_system_counter',
               'service_brake_counter', 'amber_warning_signal_counter',
               'red_warning_signal_counter', 'veh_pneumatic_supply_counter',
               'veh_electrical_supply_counter'])) IS NOT DISTINCT FROM 18 AS complete
    FROM first_messages WHERE route = 'TRAILER'
)
