-- uses: decoded_messages
-- Each tire payload of a trailer message whose receiver has a serial number.
SELECT * FROM (
    SELECT * EXCLUDE (data),
           json_extract(data, format('$.payload_tpm[{}].content', payload_no)) AS tpm
    FROM (
        SELECT *, unnest(range(json_array_length(data, 'payload_tpm')::INT))::INT AS payload_no
        FROM decoded_messages WHERE route = 'TRAILER'
    )
)
WHERE (tpm ->> 'device_serial')::BIGINT > 0
