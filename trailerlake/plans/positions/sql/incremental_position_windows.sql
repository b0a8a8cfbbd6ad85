-- uses: local_positions
SELECT ingest_id, vehicle_id, insert_day AS run_day, local_day,
       CASE WHEN local_day < insert_day - 5 THEN 'TOO_LATE'
            WHEN local_day > insert_day + 2 THEN 'TOO_EARLY'
            ELSE 'TAKEN' END AS outcome
FROM local_positions
