-- uses: walked_timeline, trip_stop_move_episodes
SELECT vehicle_id, day AS state_day, max(position_time) AS last_time,
       arg_max(stop_move, position_time) AS stop_move, arg_max(odometer, position_time) AS odometer,
       bool_or(carried) AS carried_in
FROM walked_timeline JOIN trip_stop_move_episodes USING (vehicle_id, position_time)
GROUP BY vehicle_id, day
