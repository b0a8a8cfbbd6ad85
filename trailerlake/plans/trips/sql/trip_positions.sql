-- uses: walked_timeline
SELECT *, max(position_time) OVER (PARTITION BY vehicle_id, begin_time) AS end_time
FROM walked_timeline
WHERE begin_time IS NOT NULL
