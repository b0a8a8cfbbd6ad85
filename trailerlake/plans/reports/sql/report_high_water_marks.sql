-- uses: open_requests, index_report, monitoring_report, status_report
-- uses: intervention_report, alert_report
SELECT request_id, report_type, count(reported) AS row_count,
       coalesce(max(reported), if(report_type = 'INTERVENTION', date_to, date_from))
           AS last_info_time
FROM open_requests
LEFT JOIN (
    SELECT request_id, event_time[1:19]::TIMESTAMP AS reported FROM index_report
    UNION ALL SELECT request_id, event_time[1:19]::TIMESTAMP FROM monitoring_report
    UNION ALL SELECT request_id, reported_begin FROM status_report
    UNION ALL SELECT request_id, last_update FROM intervention_report
    UNION ALL SELECT request_id, raised_at FROM alert_report
) USING (request_id)
WHERE report_type IN ('INDEX', 'MONITORING', 'STATUS', 'INTERVENTION', 'ALERT')
GROUP BY request_id, report_type, date_from, date_to
