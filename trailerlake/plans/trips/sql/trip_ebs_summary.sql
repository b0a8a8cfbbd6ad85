-- uses: trip_positions
SELECT vehicle_id, begin_time,
       sum(round(coalesce(ebs.abs_active_towing_counter, 0) * 0.5))::BIGINT AS abs_count,
       sum(round(coalesce(ebs.vdc_active_towing_counter, 0) * 0.5))::BIGINT AS vdc_count,
       sum(round(coalesce(ebs.rop_system_counter, 0) * 0.5))::BIGINT AS rop_count,
       sum(round(coalesce(ebs.yc_system_counter, 0) * 0.5))::BIGINT AS yc_count,
       sum(round(coalesce(ebs.service_brake_counter, 0) * 0.5))::BIGINT AS brake_count,
       sum(round(coalesce(ebs.amber_warning_signal_counter, 0) * 0.5))::BIGINT AS amber_count,
       sum(round(coalesce(ebs.red_warning_signal_counter, 0) * 0.5))::BIGINT AS red_count,
       if(count(load_kg) FILTER (load_kg BETWEEN 0 AND 50000) >= 0.4 * count(load_kg),
          coalesce(trunc(avg(load_kg)), 0), 0)::INT AS load_average,
       coalesce(bool_or(diag.can_activity = 2), false) AS can_connected
FROM (SELECT *, nullif(ebs.axle_load_sum_mean, 0) AS load_kg FROM trip_positions)
GROUP BY vehicle_id, begin_time
