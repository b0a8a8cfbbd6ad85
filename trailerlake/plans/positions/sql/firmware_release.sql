-- uses: usable_positions, position_releases
SELECT vehicle_id, software_version, position_time AS seen_time, own_release AS release
FROM (SELECT DISTINCT vehicle_id FROM usable_positions)
LEFT JOIN (
    SELECT * FROM usable_positions JOIN position_releases USING (ingest_id)
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id ORDER BY position_time DESC, ingest_id DESC) = 1
) USING (vehicle_id)
