-- uses: local_positions
SELECT ingest_id, vehicle_id, customer_id, position_time, local_time, local_day, zone_slug,
       data_insert::TIMESTAMP AS data_insert, head.session_number,
       nullif(len(payload_tpm), 0)::INT AS tpm_payloads,
       nullif(len(payload_ebs), 0)::INT AS ebs_payloads,
       nullif(len(payload_wsn), 0)::INT AS wsn_payloads,
       nullif(len(payload_reefer), 0)::INT AS reefer_payloads
FROM local_positions
