-- uses: timeline
SELECT vehicle_id, position_time, odometro, if(change < 0, odometro, change) AS step,
       sum(if(change < 0, odometro, change))
           OVER (PARTITION BY vehicle_id ORDER BY position_time)::BIGINT AS total_odometer
FROM (
    SELECT vehicle_id, position_time, odometro,
           odometro - lag(odometro, 1, 0) OVER (PARTITION BY vehicle_id ORDER BY position_time)
               AS change
    FROM timeline WHERE odometro >= 0
)
