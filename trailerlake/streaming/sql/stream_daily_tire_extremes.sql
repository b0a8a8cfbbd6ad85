-- uses: live_readings
SELECT vehicle_id, position_time::DATE AS reading_day,
       arg_min(customer_id, message_id) AS customer_id, min(pressure) AS min_pressure,
       max(temperature) AS max_temperature
FROM live_readings
GROUP BY ALL
