-- uses: trip_stop_move_episodes, position_truck_assets
SELECT vehicle_id, min(position_time) AS first_time, max(position_time) AS last_time, truck_id,
       count(*) AS position_count, coalesce(sum(km), 0) AS km,
       coalesce(sum(minutes) FILTER (stop_move = 1), 0) AS moving_minutes,
       list_sort([id FOR id IN list_distinct(flatten(list(asset_ids)))
                  IF id NOT IN (0, truck_id)]) AS other_assets
FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY position_time)
              - row_number() OVER (PARTITION BY vehicle_id, truck_id ORDER BY position_time)
              AS spell
    FROM trip_stop_move_episodes JOIN position_truck_assets USING (vehicle_id, position_time)
    WHERE truck_id <> 0
)
GROUP BY vehicle_id, truck_id, spell
