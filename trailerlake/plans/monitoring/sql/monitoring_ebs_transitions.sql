-- uses: usable_positions
SELECT ingest_id, vehicle_id, [trunc(v / 2)::INT FOR v IN counters] AS counts,
       [abs(v % 2) FOR v IN counters] AS states,
       if(head.session_number > 0, (diag.can_activity IS NOT DISTINCT FROM 2)::INT, NULL)
           AS can_connected,
       if(head.session_number > 0, (diag.vehicle_motion IS DISTINCT FROM 1)::INT, NULL) AS in_motion
FROM (
    SELECT *, if(len(payload_ebs) > 0, [
        ebs.abs_active_towing_counter, ebs.abs_active_towed_counter, ebs.abs_off_road_counter,
        ebs.vdc_active_towing_counter, ebs.vdc_active_towed_counter, ebs.rop_system_counter,
        ebs.yc_system_counter, ebs.service_brake_counter, ebs.brake_light_counter,
        ebs.brake_lining_counter, ebs.brake_temperature_status_counter,
        ebs.amber_warning_signal_counter, ebs.red_warning_signal_counter, ebs.loading_ramp_counter,
        ebs.supply_line_braking_counter, ebs.veh_pneumatic_supply_counter,
        ebs.veh_electrical_supply_counter, ebs.auto_towed_veh_brake_counter], NULL) AS counters
    FROM usable_positions
)
