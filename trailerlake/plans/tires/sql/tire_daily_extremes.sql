-- uses: tire_reading_details, local_positions
SELECT local_day, p.vehicle_id, p.customer_id,
       coalesce(min(pressure) FILTER (pressure <> 0), 0) AS min_pressure,
       coalesce(max(temperature) FILTER (temperature <> 0), 0) AS max_temperature,
       (max(odometro) - min(odometro)) / 10 AS distance_km
FROM tire_reading_details JOIN local_positions p USING (ingest_id)
GROUP BY ALL
