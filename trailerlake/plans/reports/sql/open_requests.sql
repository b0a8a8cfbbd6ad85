SELECT request_id, partner_id, report_type, full_request, date_from::TIMESTAMP AS date_from,
       coalesce(date_to::TIMESTAMP, TIMESTAMP '2024-04-01') AS date_to
FROM report_requests
WHERE status = 'REQUESTED'
