-- Each message once, with the basic fields of its transmission and its route.
SELECT * EXCLUDE (second), if(second BETWEEN 0 AND 4294967295, second, NULL) AS clock,
       make_timestamp(clock * 1000000) AS position_time,
       CASE WHEN vehicle_id IS NULL OR clock IS NULL THEN 'UNREADABLE'
            WHEN customer_id IS NULL THEN 'NO_CUSTOMER'
            WHEN protocolo IN (81, 82) THEN 'TRACKER'
            WHEN protocolo IS NULL OR protocolo NOT IN (83, 131) THEN 'OTHER_PROTOCOL'
            WHEN position_time > received_at + INTERVAL 300 SECOND THEN 'FUTURE'
            WHEN (data ->> 'pyaload_diag') IS NULL THEN 'NO_DIAG'
            ELSE 'TRAILER' END AS route
FROM (
    SELECT message_id, received_at::TIMESTAMP AS received_at,
           json_extract(if(json_valid(body), body, NULL), '$.summaryDevice.jsonData') AS data,
           (data ->> 'veiculo')::BIGINT AS vehicle_id, (data ->> 'cliente')::BIGINT AS customer_id,
           (data ->> 'protocolo')::INT AS protocolo, (data ->> 'data_posicao')::BIGINT AS second,
           (data ->> 'latitude')::DOUBLE AS latitude, (data ->> 'longitude')::DOUBLE AS longitude,
           (data ->> 'velocidade')::INT AS velocidade, (data ->> 'odometro')::BIGINT AS odometro,
           (data ->> '$.pyaload_diag.header.session_number')::BIGINT AS session_number
    FROM (SELECT DISTINCT * FROM position_messages)
)
