-- uses: trip_summary, infraction_details
SELECT t.vehicle_id, begin_time, end_time, distance_km,
       count(DISTINCT position_time) FILTER (infraction_type = 1) AS lateral_count,
       count(DISTINCT position_time) FILTER (infraction_type = 2) AS harsh_brake_count,
       count(DISTINCT position_time) FILTER (infraction_type = 3) AS speeding_count,
       100 * (lateral_count + harsh_brake_count + speeding_count) / nullif(distance_km, 0)
           AS per_100km
FROM trip_summary t
LEFT JOIN infraction_details i
    ON i.vehicle_id = t.vehicle_id AND position_time BETWEEN begin_time AND end_time
GROUP BY t.vehicle_id, begin_time, end_time, distance_km
