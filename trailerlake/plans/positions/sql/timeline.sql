-- uses: usable_positions
SELECT * FROM usable_positions
QUALIFY ingest_id = min(ingest_id) OVER (PARTITION BY vehicle_id, position_time)
