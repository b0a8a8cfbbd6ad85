-- uses: infraction_details
SELECT customer_id, vehicle_id, position_time::DATE AS infraction_day, infraction_type,
       count(*) AS infraction_count
FROM infraction_details
GROUP BY ALL
