-- uses: walked_timeline, cumulative_odometer
SELECT vehicle_id, position_time, (begin_time IS NOT NULL)::INT AS stop_move,
       sum(opens_episode::INT) OVER daily::INT AS episode,
       coalesce(lag(position_time) OVER daily, day::TIMESTAMP) AS previous_time,
       coalesce(lead(position_time) OVER daily, day + TIME '23:59:59') AS next_time,
       round(epoch(next_time - if(row_number() OVER daily = 1, day::TIMESTAMP, position_time)) / 60,
             4) AS minutes,
       odometer,
       coalesce(lead(odometer) OVER daily - odometer, 0) / 10
           + if(carried, odometer - lag(odometer) OVER whole, 0) / 10 AS km,
       nullif(ebs.axle_load_sum_mean, 0) AS load_kg
FROM (
    SELECT w.*, coalesce(o.total_odometer, 0) AS odometer,
           row_number() OVER in_day = 1
               OR begin_time IS DISTINCT FROM lag(begin_time) OVER in_day AS opens_episode
    FROM walked_timeline w ASOF LEFT JOIN cumulative_odometer o USING (vehicle_id, position_time)
    WINDOW in_day AS (PARTITION BY w.vehicle_id, day ORDER BY w.position_time)
)
WINDOW whole AS (PARTITION BY vehicle_id ORDER BY position_time),
       daily AS (PARTITION BY vehicle_id, day ORDER BY position_time)
