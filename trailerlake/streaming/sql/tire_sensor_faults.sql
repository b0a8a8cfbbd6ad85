-- uses: stream_sensor_health
SELECT *, if(vehicle_last_seen >= last_seen + INTERVAL 1 DAY, 'SILENT', 'LOW_BATTERY') AS fault
FROM stream_sensor_health s
WHERE (fault = 'SILENT' OR first_battery_alert IS NOT NULL)
  AND NOT EXISTS (
      FROM stream_sensor_health successor
      WHERE successor.customer_id = s.customer_id AND successor.vehicle_id = s.vehicle_id
        AND successor.tire_position = s.tire_position AND successor.last_seen > s.last_seen
  )
