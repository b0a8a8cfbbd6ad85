-- uses: load_changes
SELECT score_id, vehicle_id, score_time::TIMESTAMP AS score_time, performance, change_time,
       flagged OR coalesce(score_time <= change_time, false) AS outdated,
       outdated AND NOT flagged AS newly_flagged
FROM brake_score_history
LEFT JOIN (
    SELECT vehicle_id, change_time FROM load_changes JOIN vehicles USING (vehicle_id)
    WHERE list_contains(services, 'WEB_OPC_BPSPRC') AND max_load_kg > 0
) USING (vehicle_id)
