-- uses: open_requests, undelivered_positions, odometer_state_merge
SELECT DISTINCT request_id, vehicle_id, device_name,
       strftime(position_time, '%Y-%m-%dT%H:%M:%S.000Z') AS event_time, external_id, vehicle_label,
       latitude, longitude, odometro, 100 * total_odometer AS total_metres,
       (diag.power_source IS TRUE)::INT AS power_source,
       if(len(payload_wsn) > 0,
          coalesce([{slot: a.index + 1, id: a.id, tag: a.tag, battery_status: a.battery_status}
                    FOR a IN wsn.vid IF a.id <> 0], []), NULL) AS assets
FROM open_requests
JOIN undelivered_positions USING (partner_id)
LEFT JOIN odometer_state_merge USING (vehicle_id)
WHERE report_type = 'INDEX' AND position_time > date_from AND position_time <= date_to
