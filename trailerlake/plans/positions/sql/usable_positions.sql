-- Each landed row with a vehicle and a usable time, once.
SELECT *, veiculo AS vehicle_id, cliente AS customer_id,
       make_timestamp(data_posicao * 1000000) AS position_time,
       make_timestamp(data_posicao * 1000000)::DATE AS day,
       (data_insert::TIMESTAMP - INTERVAL 1 MICROSECOND)::DATE AS insert_day,
       if(pyaload_diag.header.session_number > 0, pyaload_diag.header, NULL) AS head,
       if(pyaload_diag.header.session_number > 0, pyaload_diag.content, NULL) AS diag,
       payload_tpm[1].content AS tpm, payload_ebs[1].content AS ebs,
       payload_wsn[1].content AS wsn, payload_reefer[1].content AS reefer
FROM (SELECT DISTINCT ON (ingest_id) * FROM positions)
WHERE veiculo IS NOT NULL AND data_posicao BETWEEN 0 AND 4294967295
