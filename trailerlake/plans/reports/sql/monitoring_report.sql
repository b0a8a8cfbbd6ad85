-- uses: open_requests, undelivered_positions, monitoring_sensor_lists
SELECT DISTINCT request_id, vehicle_id, device_name,
       strftime(position_time, '%Y-%m-%dT%H:%M:%S.000Z') AS event_time, external_id, vehicle_label,
       arg_max(own_release, (position_time, ingest_id)) OVER (PARTITION BY request_id, vehicle_id)
           AS release,
       head.payload_cause AS cause, latitude, longitude, odometro, diag.gnss_altitude,
       diag.gnss_heading, diag.gnss_speed, diag.gnss_hdop, diag.gnss_vdop,
       coalesce(len(tires), 0)::INT AS tire_count, coalesce(len(assets), 0)::INT AS asset_count
FROM open_requests
JOIN undelivered_positions USING (partner_id)
JOIN monitoring_sensor_lists USING (ingest_id, vehicle_id)
WHERE report_type = 'MONITORING' AND position_time > date_from AND position_time <= date_to
