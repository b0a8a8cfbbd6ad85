-- uses: valid_slots, tire_reading_details
WITH days AS (
    SELECT vehicle_id, sensor_id, position_time::DATE AS check_day, tire_position,
           min(pressure) OVER (PARTITION BY vehicle_id, sensor_id, check_day) AS pressure,
           nominal_pressure::DOUBLE * low_pressure_warning_thr / 100 AS warning_pressure
    FROM valid_slots SEMI JOIN tire_reading_details USING (ingest_id, payload_no, slot_no)
    WHERE pressure > 0
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, sensor_id, check_day
        ORDER BY position_time DESC, ingest_id DESC, payload_no DESC, slot_no DESC) = 1
), weeks AS (
    SELECT d.*, (d.check_day - e.check_day)::HUGEINT AS x, e.pressure::HUGEINT AS y
    FROM days d JOIN days e USING (vehicle_id, sensor_id)
    WHERE d.check_day - e.check_day BETWEEN 0 AND 6
), trends AS (
    SELECT vehicle_id, sensor_id, check_day, tire_position, pressure, warning_pressure,
           count(*)::INT AS day_count, count(*) * sum(x * y) - sum(x) * sum(y) AS rise,
           count(*) * sum(x * x) - sum(x) * sum(x) AS run
    FROM weeks GROUP BY ALL
)
SELECT vehicle_id, sensor_id, check_day, tire_position, pressure, day_count,
       if(day_count >= 3, sign(rise) * ((2 * abs(rise) + run) // (2 * run)), NULL)::BIGINT
           AS loss_per_day,
       coalesce(loss_per_day >= 10000, false) AS leaking, warning_pressure,
       if(leaking AND warning_pressure IS NOT NULL,
          greatest((pressure - warning_pressure) / loss_per_day, 0), NULL) AS days_to_warning
FROM trends
