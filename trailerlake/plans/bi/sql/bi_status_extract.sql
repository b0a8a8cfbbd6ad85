-- uses: undelivered_trips, bi_vehicles, trip_tire_summary, trip_probe_summary, trip_asset_summary
SELECT t.* EXCLUDE (partner_id, installed), sensor_id, tire_position, min_pressure,
       tire.max_temperature AS tire_max_temperature, probe_index,
       probe.max_temperature AS probe_max_temperature, asset_index, asset_id
FROM undelivered_trips t
SEMI JOIN bi_vehicles USING (vehicle_id)
LEFT JOIN trip_tire_summary tire USING (vehicle_id, begin_time)
LEFT JOIN trip_probe_summary probe USING (vehicle_id, begin_time)
LEFT JOIN trip_asset_summary USING (vehicle_id, begin_time)
WHERE installed
  AND reported_begin BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-03-26 23:59:59'
