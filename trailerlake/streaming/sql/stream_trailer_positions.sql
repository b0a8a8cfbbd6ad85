-- uses: first_messages
SELECT vehicle_id, position_time, message_id, customer_id, received_at, latitude, longitude,
       velocidade, odometro, session_number,
       (data ->> '$.pyaload_diag.header.owner_id')::BIGINT AS owner_id,
       coalesce(motion || '-' || ['STATIC', 'TRIP', 'UNPOWERED', 'MODAL-EM MOV COM BATERIA',
                                  'ANORMAL', 'N/A'][greatest(motion, 0)], 'INDEFINIDO')
           AS motion_label,
       coalesce(cause || '-' || ['NOT DEFINED', 'SCHEDULED', 'POWER_ON', 'POWER_OFF', 'MOTION',
                                 'UNMOTION', 'GNSS_FIX', 'REQUEST', 'TPM_EVT', 'DOOR_EVT', 'MOVING',
                                 'SAFETY', 'N/A', 'N/A'][greatest(cause + 1, 0)], 'INDEFINIDO')
           AS cause_label,
       if(external, '1-BATERIA EXTERNA', '0-ALIMENTACAO INTERNA') AS power_label,
       (diag ->> if(external, 'vehicle_voltage', 'battery_voltage'))::DOUBLE AS supply_voltage,
       CASE WHEN charge = 0 THEN -1 WHEN charge > 5 THEN 100 ELSE (charge - 1) * 25 END
           AS battery_percent
FROM (
    SELECT *, data -> '$.pyaload_diag.content' AS diag,
           (data ->> '$.pyaload_diag.header.payload_cause')::INT AS cause,
           (diag ->> 'vehicle_motion')::INT AS motion,
           (diag ->> 'power_source')::BOOLEAN AS external,
           (diag ->> 'battery_charge_level')::INT AS charge
    FROM first_messages WHERE route = 'TRAILER'
)
