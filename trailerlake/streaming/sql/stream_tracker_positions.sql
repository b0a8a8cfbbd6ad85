-- uses: first_messages
SELECT vehicle_id, position_time, message_id, customer_id, received_at, latitude, longitude,
       velocidade, odometro, (data ->> 'horimetro')::BIGINT AS horimetro,
       data ->> 'ignicao' AS ignicao, data ->> 'gps_valido' AS gps_valido,
       data ->> 'pos_memoria' AS pos_memoria,
       if((data ->> 'bateriaExt') = '1', '1-BATERIA EXTERNA', '0-ALIMENTACAO INTERNA')
           AS power_label,
       8 AS threshold_motion, 0 AS threshold_unmotion, 0 AS satellite
FROM first_messages
WHERE route = 'TRACKER'
