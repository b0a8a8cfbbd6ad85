-- uses: decoded_messages
SELECT message_id, route, if(route = 'UNREADABLE', NULL, vehicle_id) AS vehicle_id,
       if(route = 'UNREADABLE', NULL, position_time) AS position_time,
       if(route = 'UNREADABLE', NULL, protocolo) AS protocolo
FROM decoded_messages
