-- uses: trip_segments, trip_tire_summary, trip_probe_summary, trip_asset_summary
SELECT vehicle_id, begin_time, tires, receivers, probes, assets
FROM trip_segments
LEFT JOIN (
    SELECT vehicle_id, begin_time,
           list(struct_pack(sensor := printf('%02x', sensor_id), tire_position := tire_position,
                            first_pressure := first_pressure, last_pressure := last_pressure,
                            min_pressure := min_pressure, max_pressure := max_pressure,
                            min_temperature := min_temperature, max_temperature := max_temperature)
                ORDER BY sensor_id) AS tires
    FROM (
        SELECT DISTINCT ON (vehicle_id, begin_time, sensor_id) * FROM trip_tire_summary
        ORDER BY device_serial, device_position NULLS LAST, sensor_index NULLS LAST
    ) GROUP BY ALL
) USING (vehicle_id, begin_time)
LEFT JOIN (
    SELECT vehicle_id, begin_time,
           list({receiver: printf('%02x', device_serial), high_temperature_thr: threshold}
                ORDER BY device_serial) AS receivers
    FROM (
        SELECT vehicle_id, begin_time, device_serial, max(high_temperature_thr) AS threshold
        FROM trip_tire_summary WHERE device_serial >= 0 GROUP BY ALL
    ) GROUP BY ALL
) USING (vehicle_id, begin_time)
LEFT JOIN (
    SELECT vehicle_id, begin_time,
           list(struct_pack(probe_index, first_temperature, min_temperature, max_temperature)
                ORDER BY probe_index NULLS LAST) AS probes
    FROM trip_probe_summary GROUP BY ALL
) USING (vehicle_id, begin_time)
LEFT JOIN (
    SELECT vehicle_id, begin_time,
           list({slot: asset_index + 1, asset: printf('%02x', asset_id), tag: tag,
                 battery_status: battery_status} ORDER BY asset_id) AS assets
    FROM (
        SELECT DISTINCT ON (vehicle_id, begin_time, asset_id) * FROM trip_asset_summary
        ORDER BY asset_index NULLS LAST
    ) GROUP BY ALL
) USING (vehicle_id, begin_time)
