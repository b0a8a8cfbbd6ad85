SELECT message_id, device_name, try_strptime(sent[1:19], '%Y-%m-%dT%H:%M:%S') AS position_time,
       received_at::TIMESTAMP AS insert_time, received_at::DATE AS insert_date
FROM (
    SELECT DISTINCT message_id, received_at,
           if(json_valid(body), body, NULL) ->> '$.ROName' AS device_name,
           if(json_valid(body), body, NULL) ->> '$.EvtDateTime' AS sent
    FROM partner_messages
)
WHERE device_name IS NOT NULL AND position_time IS NOT NULL
  AND regexp_full_match(sent, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z')
