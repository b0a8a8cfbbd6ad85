-- uses: brake_event_kinematics
SELECT vehicle_id,
       row_number() OVER (PARTITION BY vehicle_id ORDER BY message_time, brake_time, frame_id) - 199
           AS window_no,
       first(message_time) OVER recent AS first_time, message_time AS last_time,
       frame_id AS last_frame_id, avg(load_t) OVER recent AS mean_load_t,
       avg(retarder_share) OVER recent AS rolling_retarder,
       if(rolling_retarder < 0.3,
          0.3 + (pressure_bar - 0.3) * (1 - 0.23 * (1 - 3.3 * rolling_retarder)), pressure_bar)
           AS adjusted_pressure
FROM brake_event_kinematics
WINDOW recent AS (PARTITION BY vehicle_id ORDER BY message_time, brake_time, frame_id
                  ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
QUALIFY count(brake) OVER recent = 200
