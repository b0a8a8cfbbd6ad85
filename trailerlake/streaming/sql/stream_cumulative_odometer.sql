-- uses: cumulative_odometer
SELECT vehicle_id, position_time::DATE AS odometer_day, count(*) AS position_count,
       sum(step)::BIGINT AS distance, arg_max(total_odometer, position_time) AS closing_total
FROM cumulative_odometer
GROUP BY ALL
