SELECT request_id, report_type, start AS date_from,
       CASE WHEN report_type = 'MONITORING' AND date_to IS NULL
                THEN if(hours_old < 6, start, start + INTERVAL 2 HOUR)
            WHEN report_type = 'STATUS' AND hours_old < 150 THEN start
            WHEN date_to IS NULL AND hours_old > 6 THEN start + INTERVAL 6 HOUR
            ELSE date_to::TIMESTAMP END AS resolved_to,
       if(report_type IN ('INDEX', 'MONITORING', 'STATUS', 'INTERVENTION', 'ALERT'),
          'IN_PROCESS', 'ERRO') AS new_status,
       if(new_status = 'ERRO', 'Invalid Report Type', NULL) AS failure_message
FROM (
    SELECT *, date_from::TIMESTAMP AS start,
           epoch(TIMESTAMP '2024-04-01' - date_from::TIMESTAMP) / 3600 AS hours_old
    FROM report_requests WHERE status = 'REQUESTED'
)
