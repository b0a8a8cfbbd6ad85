-- uses: trip_positions
SELECT vehicle_id, begin_time, p.index AS probe_index,
       first(p.temperature ORDER BY position_time, place) AS first_temperature,
       min(p.temperature) AS min_temperature, max(p.temperature) AS max_temperature
FROM trip_positions,
     unnest(flatten([w.content.tes FOR w IN payload_wsn])) WITH ORDINALITY AS probes(p, place)
WHERE p.temperature > 0
GROUP BY ALL
