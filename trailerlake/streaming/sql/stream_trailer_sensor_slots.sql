-- uses: first_messages
SELECT vehicle_id, position_time,
       nullif((wsn ->> '$.vid[0].id')::BIGINT, 0) AS truck_id_0,
       nullif((wsn ->> '$.vid[1].id')::BIGINT, 0) AS truck_id_1,
       nullif((wsn ->> '$.vid[2].id')::BIGINT, 0) AS truck_id_2,
       nullif(wsn ->> '$.vid[0].tag', '') AS truck_tag_0,
       nullif(wsn ->> '$.vid[1].tag', '') AS truck_tag_1,
       nullif(wsn ->> '$.vid[2].tag', '') AS truck_tag_2,
       (wsn ->> '$.tes[0].temperature')::INT AS temperature_0,
       (wsn ->> '$.tes[1].temperature')::INT AS temperature_1,
       (wsn ->> '$.tes[2].temperature')::INT AS temperature_2,
       (wsn ->> '$.tes[3].temperature')::INT AS temperature_3,
       nullif((tpm ->> 'device_serial')::BIGINT, 0) AS device_serial,
       nullif((tpm ->> 'nominal_pressure')::BIGINT, 0) AS nominal_pressure,
       nullif((tpm ->> 'low_pressure_alert_thr')::INT, 0) AS low_pressure_alert_thr,
       nullif((tpm ->> 'low_pressure_warning_thr')::INT, 0) AS low_pressure_warning_thr,
       nullif((tpm ->> 'high_temperature_thr')::INT, 0) AS high_temperature_thr,
       coalesce((tpm ->> 'device_position')::INT, 0) AS device_position
FROM (
    SELECT *, data -> '$.payload_wsn[0].content' AS wsn, data -> '$.payload_tpm[0].content' AS tpm
    FROM first_messages WHERE route = 'TRAILER'
)
