-- uses: local_positions
SELECT run_day, ingest_id, gmt_bucket, vehicle_id, local_day, position_time,
       (insert_day = run_day)::INT AS flag_new
FROM (
    SELECT DISTINCT insert_day AS run_day, vehicle_id, local_day
    FROM local_positions
    WHERE gmt_bucket IS NOT NULL AND local_day BETWEEN insert_day - 5 AND insert_day + 1
)
JOIN local_positions USING (vehicle_id, local_day)
WHERE insert_day <= run_day
