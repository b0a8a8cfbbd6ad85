-- uses: decoded_messages
SELECT vehicle_id, 'PENDING' AS status, arg_min(route, message_id) AS unit_kind,
       min(message_id) AS message_id, arg_min(position_time, message_id) AS position_time
FROM decoded_messages
WHERE route IN ('TRAILER', 'TRACKER')
GROUP BY vehicle_id
