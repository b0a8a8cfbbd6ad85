-- uses: cumulative_odometer
SELECT vehicle_id, arg_max(total_odometer, position_time) AS total_odometer,
       arg_max(odometro, position_time) AS last_odometro,
       min(position_time)::DATE AS first_day, max(position_time)::DATE AS last_day
FROM cumulative_odometer
GROUP BY vehicle_id
