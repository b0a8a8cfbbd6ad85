-- uses: trip_positions
SELECT vehicle_id, begin_time, a.index AS asset_index, a.id AS asset_id,
       arg_max(a.tag, (position_time, place)) AS tag,
       arg_max(a.battery_status, (position_time, place)) AS battery_status
FROM trip_positions,
     unnest(flatten([w.content.vid FOR w IN payload_wsn])) WITH ORDINALITY AS assets(a, place)
WHERE a.id > 0
GROUP BY ALL
