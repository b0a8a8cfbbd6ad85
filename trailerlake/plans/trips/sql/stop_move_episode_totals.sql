-- uses: trip_stop_move_episodes, timeline
SELECT vehicle_id, day, episode, stop_move, min(position_time) AS first_time,
       max(next_time) AS until, count(*) AS position_count, round(sum(e.minutes), 4) AS minutes,
       round(sum(e.km), 1) AS km, max(velocidade) AS top_speed,
       arg_min(t.latitude, position_time) FILTER (t.latitude <> 0 AND t.longitude <> 0) AS latitude,
       arg_min(t.longitude, position_time) FILTER (t.latitude <> 0 AND t.longitude <> 0)
           AS longitude
FROM trip_stop_move_episodes e JOIN timeline t USING (vehicle_id, position_time)
GROUP BY ALL
