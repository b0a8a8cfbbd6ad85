-- uses: timeline
-- Each vehicle's timeline, walked row by row with the state of the current trip.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT vehicle_id, day, data_posicao AS second, head.payload_cause AS cause,
           diag.vehicle_motion AS motion, coalesce(diag.power_source, false) AS powered,
           coalesce(diag.can_activity = 2, false) AS bus,
           row_number() OVER whole AS n, row_number() OVER daily = 1 AS opens_day,
           data_posicao - lag(data_posicao) OVER whole AS gap_before,
           lead(data_posicao) OVER daily - data_posicao AS gap_after,
           diag.gnss_distance > 0 AND lead(diag.gnss_distance) OVER daily < diag.gnss_distance
               AS gnss_falls
    FROM timeline
    WINDOW whole AS (PARTITION BY vehicle_id ORDER BY data_posicao),
           daily AS (PARTITION BY vehicle_id, day ORDER BY data_posicao)
),
walk AS (
    SELECT DISTINCT vehicle_id, 0::BIGINT AS n, NULL::BIGINT AS second, false AS carried,
           NULL::STRUCT(second BIGINT, motion INT, powered BOOLEAN, bus BOOLEAN) AS start,
           NULL::BIGINT AS still_since, NULL::VARCHAR AS end_cause
    FROM steps
    UNION ALL
    SELECT vehicle_id, n, second, carried, start, still_since,
           CASE WHEN start IS NULL THEN NULL
                WHEN second - still_since >= 300 THEN 'UNMOTION'
                WHEN gnss_falls THEN 'GNSS DISTANCE TO ZERO'
                WHEN gap_after IS NULL THEN 'LOSS OF MESSAGES'
                WHEN gap_after >= if(start.powered, 2700, 900) THEN 'LACK OF MESSAGES'
                WHEN motion = 4 AND start.motion IN (3, 5) THEN 'TRANSPORT MODE CHANGE'
                WHEN counts_as = 11 THEN 'SAFETY MESSAGE'
                WHEN start.powered = start.bus AND powered = bus AND powered <> start.powered
                    THEN 'EBS(CAN_ACTIVITY)/POWERSOURCE' END
    FROM (
        SELECT *, if(carried, 4, cause) AS counts_as,
               coalesce(running, if(counts_as = 4, struct_pack(second, motion, powered, bus), NULL))
                   AS start,
               CASE counts_as WHEN 4 THEN NULL WHEN 5 THEN coalesce(still_before, second)
                              ELSE still_before END AS still_since
        FROM (
            SELECT s.*, if(w.end_cause IS NULL, w.start, NULL) AS running,
                   w.still_since AS still_before,
                   opens_day AND w.start IS NOT NULL AND gap_before < if(s.powered, 2700, 900)
                       AS carried
            FROM walk w JOIN steps s ON s.vehicle_id = w.vehicle_id AND s.n = w.n + 1
        )
    )
)
SELECT t.*, w.carried, make_timestamp(w.start.second * 1000000) AS begin_time, w.end_cause
FROM timeline t JOIN walk w ON w.vehicle_id = t.vehicle_id AND w.second = t.data_posicao
