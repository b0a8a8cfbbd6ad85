-- uses: trip_positions
SELECT vehicle_id, begin_time, end_time, max(end_cause) AS end_cause, count(*) AS position_count
FROM trip_positions
GROUP BY vehicle_id, begin_time, end_time
