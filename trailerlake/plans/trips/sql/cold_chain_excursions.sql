-- uses: trip_positions, monitoring_reefer_lists
WITH samples AS (
    SELECT t.vehicle_id, begin_time, position_time, c.rank AS compartment,
           c.probe_value - c.setpoint AS deviation,
           CASE WHEN deviation > 1 THEN 'WARM' WHEN deviation < -1 THEN 'COLD' END AS direction
    FROM trip_positions t
    JOIN monitoring_reefer_lists USING (ingest_id), unnest(compartments) AS listed(c)
    WHERE deviation IS NOT NULL
), numbered AS (
    SELECT *, lead(position_time) OVER along AS next_time,
           row_number() OVER along
               - row_number() OVER (PARTITION BY vehicle_id, begin_time, compartment, direction
                                    ORDER BY position_time) AS spell
    FROM samples
    WINDOW along AS (PARTITION BY vehicle_id, begin_time, compartment ORDER BY position_time)
)
SELECT vehicle_id, compartment, min(position_time) AS first_time, begin_time, direction,
       max(position_time) AS last_time, last(next_time ORDER BY position_time) AS ended_time,
       date_diff('second', first_time, coalesce(ended_time, last_time)) AS seconds,
       count(*) AS sample_count,
       if(direction = 'WARM', max(deviation), min(deviation)) AS peak_deviation,
       avg(deviation) AS mean_deviation
FROM numbered
WHERE direction IS NOT NULL
GROUP BY vehicle_id, begin_time, compartment, direction, spell
