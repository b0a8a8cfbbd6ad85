SELECT DISTINCT ingest_id,
       CASE WHEN veiculo IS NULL THEN 'NO_VEHICLE'
            WHEN data_posicao IS NULL THEN 'NO_TIME'
            WHEN data_posicao < 0 OR data_posicao > 4294967295 THEN 'BAD_CLOCK' END AS reason,
       data_insert::TIMESTAMP AS data_insert, veiculo AS vehicle_id, cliente AS customer_id,
       pyaload_diag.header.owner_id AS unit_id, data_posicao AS clock
FROM positions
WHERE reason IS NOT NULL
