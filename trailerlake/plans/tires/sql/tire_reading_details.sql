-- uses: valid_slots
SELECT ingest_id, payload_no, slot_no, vehicle_id, customer_id, position_time, sensor_id,
       tire_position, pressure, temperature
FROM valid_slots
WHERE device_serial > 0
  AND vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE list_contains(services, 'WEB_SEG_TPMS'))
