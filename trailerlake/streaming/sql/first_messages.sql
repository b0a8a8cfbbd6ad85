-- uses: decoded_messages
SELECT * FROM decoded_messages
QUALIFY message_id = min(message_id) OVER (PARTITION BY route, vehicle_id, position_time)
