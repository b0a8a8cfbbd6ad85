-- uses: open_requests, undelivered_trips, firmware_release, trip_status_lists
SELECT request_id, t.* EXCLUDE (partner_id, installed), release,
       coalesce(len(tires), 0)::INT AS tire_count, coalesce(len(assets), 0)::INT AS asset_count
FROM (
    SELECT *, json_extract(if(json_valid(full_request), full_request, NULL),
                           '$.scopeParams[0].TRIP_TYPE') AS wanted
    FROM open_requests WHERE report_type = 'STATUS'
)
JOIN undelivered_trips t USING (partner_id)
JOIN firmware_release USING (vehicle_id)
JOIN trip_status_lists USING (vehicle_id, begin_time)
WHERE reported_begin > date_from AND reported_begin <= date_to
  AND (json_type(wanted) IS DISTINCT FROM 'VARCHAR' OR trip_mode = (wanted ->> '$'))
