-- uses: trip_stop_move_episodes, trip_summary
SELECT days.*, count(begin_time) AS trip_count, coalesce(sum(minutes), 0) AS trip_minutes,
       coalesce(sum(distance_km), 0) AS trip_km
FROM (
    SELECT vehicle_id, position_time::DATE AS trip_day, count(*) AS position_count,
           sum(stop_move)::BIGINT AS moving_positions, max(episode) AS episode_count,
           arg_max(odometer, position_time) AS closing_odometer
    FROM trip_stop_move_episodes GROUP BY ALL
) days
LEFT JOIN trip_summary t ON t.vehicle_id = days.vehicle_id AND t.begin_time::DATE = trip_day
GROUP BY ALL
