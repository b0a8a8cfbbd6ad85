-- uses: usable_positions, speed_limits_by_vehicle
SELECT ingest_id, speed_limit, ebs_no::INT AS ebs_no, wsn_no::INT AS wsn_no, infraction_type,
       vehicle_id, customer_id, position_time, latitude, longitude,
       if(len(trucks) > 0, trucks[1], 0) AS truck_id,
       if(infraction_type = 1, brakes.lateral_acc_max, 0) AS lateral_acc_max,
       if(infraction_type = 1, brakes.lateral_acc_min, 0) AS lateral_acc_min
FROM (
    SELECT *, payload_ebs[ebs_no + 1].content AS brakes,
           [a.id FOR a IN payload_wsn[wsn_no + 1].content.vid[1:3] IF a.status = 'active'] AS trucks
    FROM usable_positions JOIN speed_limits_by_vehicle USING (vehicle_id),
         range(greatest(len(payload_ebs), 1)) AS brake_payloads(ebs_no),
         range(greatest(len(payload_wsn), 1)) AS sensor_payloads(wsn_no),
         (VALUES (1), (2), (3)) AS kinds(infraction_type)
)
WHERE CASE infraction_type WHEN 1 THEN brakes.vdc_active_towed_counter > 0
                           WHEN 2 THEN brakes.abs_active_towed_counter >= 2
                           ELSE velocidade > speed_limit END
  AND vehicle_id IN (
      SELECT vehicle_id FROM vehicles, unnest(services) AS tags(service)
      WHERE starts_with(service, 'WEB_CCA'))
