-- uses: zone_staging, infraction_details, tire_reading_details
SELECT run_day, vehicle_id, local_day, gmt_bucket, count(*) AS staged_positions,
       sum(flag_new)::BIGINT AS new_positions,
       coalesce(sum(infractions), 0)::BIGINT AS infraction_count,
       coalesce(sum(infractions * flag_new), 0)::BIGINT AS new_infractions,
       coalesce(sum(readings * flag_new), 0)::BIGINT AS new_readings,
       if(count(readings) > 0, coalesce(min(lowest), 0), NULL) AS min_pressure,
       if(count(readings) > 0, coalesce(max(hottest), 0), NULL) AS max_temperature
FROM zone_staging
LEFT JOIN (SELECT ingest_id, count(*) AS infractions FROM infraction_details GROUP BY ALL)
    USING (ingest_id)
LEFT JOIN (
    SELECT ingest_id, count(*) AS readings, min(nullif(pressure, 0)) AS lowest,
           max(nullif(temperature, 0)) AS hottest
    FROM tire_reading_details GROUP BY ALL
) USING (ingest_id)
GROUP BY ALL
