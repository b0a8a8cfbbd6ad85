-- uses: trip_positions
SELECT vehicle_id, begin_time,
       if(first(diag.power_source ORDER BY position_time), 'MAIN_SOURCE', 'BATTERY_SOURCE')
           AS power_source,
       count(*) FILTER (diag.power_source IS NOT TRUE) AS battery_positions,
       trunc(arg_min(diag.battery_voltage, position_time))::INT AS start_voltage,
       trunc(arg_max(diag.battery_voltage, position_time))::INT AS stop_voltage,
       arg_min(charge, position_time) AS first_charge,
       arg_max(charge, position_time) AS last_charge,
       coalesce(sum(rise) FILTER (rise > 0), 0)::BIGINT AS climb_m,
       coalesce(sum(-rise) FILTER (rise < 0), 0)::BIGINT AS descent_m
FROM (
    SELECT *, greatest((diag.battery_charge_level - 1) * 25, 0) AS charge,
           diag.gnss_altitude::BIGINT - lag(diag.gnss_altitude)
               OVER (PARTITION BY vehicle_id, begin_time ORDER BY position_time) AS rise
    FROM trip_positions
)
GROUP BY vehicle_id, begin_time
