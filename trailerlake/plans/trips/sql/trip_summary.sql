-- uses: timeline, trip_positions
WITH trips AS (
    SELECT vehicle_id, day, begin_time, end_time, max(end_cause) AS end_cause,
           first(diag.vehicle_motion ORDER BY position_time) AS motion,
           first(latitude ORDER BY position_time) AS begin_latitude,
           first(longitude ORDER BY position_time) AS begin_longitude,
           min(diag.gnss_distance) AS begin_gnss, max(diag.gnss_distance) AS end_gnss,
           max(coalesce(software_version, '0')) AS software_version,
           (end_gnss - begin_gnss + 5) // 10 AS centi_km,
           (date_diff('second', begin_time, end_time) * 100 + 30) // 60 AS centi_minutes,
           (centi_minutes + 30) // 60 AS centi_hours
    FROM trip_positions
    GROUP BY vehicle_id, day, begin_time, end_time
),
so_far AS (
    SELECT vehicle_id, begin_time, min(position_time) AS first_of_day,
           arg_max(latitude, position_time) FILTER (latitude <> 0) AS end_latitude,
           arg_max(longitude, position_time) FILTER (longitude <> 0) AS end_longitude
    FROM trips JOIN timeline USING (vehicle_id, day)
    WHERE position_time <= end_time
    GROUP BY vehicle_id, begin_time
)
SELECT vehicle_id, begin_time, end_time,
       if(begin_time = first_of_day, day::TIMESTAMP, begin_time) AS reported_begin, end_cause,
       CASE motion WHEN 2 THEN 'POWERED' WHEN 3 THEN 'BATTERY' WHEN 4 THEN 'MULTIMODAL'
                   ELSE 'UNDEFINED' END AS trip_mode,
       begin_latitude, begin_longitude, end_latitude, end_longitude, begin_gnss, end_gnss,
       centi_km / 100 AS distance_km, centi_minutes / 100 AS minutes,
       if(centi_km > 0 AND centi_hours > 0, (centi_km * 1000 // centi_hours + 5) // 10, 0) / 100
           AS speed_kmh,
       software_version
FROM trips JOIN so_far USING (vehicle_id, begin_time)
