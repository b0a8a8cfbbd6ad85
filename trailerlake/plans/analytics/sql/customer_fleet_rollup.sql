-- uses: customer_vehicle_hierarchy, trip_summary, infraction_details
SELECT customer_id, count(vehicle_id) AS vehicle_count,
       count(*) FILTER (depth = 0) AS own_vehicles, coalesce(sum(trips), 0)::BIGINT AS trip_count,
       coalesce(sum(km), 0) AS distance_km,
       coalesce(sum(infractions), 0)::BIGINT AS infraction_count,
       100 * infraction_count / nullif(distance_km, 0) AS infractions_per_100km
FROM fleet_customers
LEFT JOIN customer_vehicle_hierarchy USING (customer_id)
LEFT JOIN (
    SELECT vehicle_id, count(*) AS trips, sum(distance_km) AS km FROM trip_summary GROUP BY ALL
) USING (vehicle_id)
LEFT JOIN (SELECT vehicle_id, count(*) AS infractions FROM infraction_details GROUP BY ALL)
    USING (vehicle_id)
GROUP BY customer_id
