-- uses: taken_positions, valid_slots
SELECT ingest_id, vehicle_id, position_time, received_time, latitude, longitude, velocidade,
       odometro, if(bateriaext = 0, 'BATTERY', 'MAIN') AS power_source,
       ['TIMER', 'IGNITION_ON', 'IGNITION_OFF', 'VEHICLE_MOTION_START', 'VEHICLE_MOTION_END',
        'GPS_FIX', NULL, NULL, 'TELL_TALE', 'TIMER', 'TELL_TALE'][greatest(head.payload_cause, 0)]
           AS trigger_type,
       CASE WHEN diag.vehicle_motion IN (2, 3) THEN 'STANDARD'
            WHEN diag.vehicle_motion = 4 THEN 'COMBINED'
            WHEN diag.vehicle_motion IN (0, 1, 5, 6) THEN 'OMITTED' END AS transport_mode,
       ebs.axle_load_sum_mean AS axle_load,
       nullif([{rank: d.index, state: if(d.status = 1, 'OPEN', 'CLOSED')} FOR d IN wsn.dos], [])
           AS doors,
       nullif([{rank: t.index, temperature: t.temperature}
               FOR t IN wsn.tes IF t.temperature > -50], []) AS temperatures,
       nullif([{rank: a.index, id: a.id, tag: a.tag} FOR a IN wsn.vid IF a.status = 'active'], [])
           AS assets,
       tires
FROM taken_positions
LEFT JOIN (
    SELECT ingest_id,
           list({tire_position: tire_position, bar: round(pressure * 0.00001, 2)::DOUBLE,
                 temperature: temperature} ORDER BY slot_no) AS tires
    FROM valid_slots WHERE payload_no = 0 GROUP BY ingest_id
) USING (ingest_id)
WHERE received_time IS NULL OR received_time >= TIMESTAMP '2024-03-12'
