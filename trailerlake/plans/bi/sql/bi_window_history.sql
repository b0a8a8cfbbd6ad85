-- uses: usable_positions
WITH RECURSIVE walk(report_type, length, window_start) AS (
    SELECT report_type, to_hours(hours), TIMESTAMP '2024-03-01'
    FROM (VALUES ('INDEX', 24), ('STATUS', 24), ('MONITORING', 6)) AS extracts(report_type, hours)
    UNION ALL
    SELECT report_type, length, window_start + length
    FROM walk WHERE window_start <= TIMESTAMP '2024-04-01' - INTERVAL 6 DAY
),
windows AS (
    SELECT report_type, window_start, window_start + length - INTERVAL 1 SECOND AS window_end,
           window_start <= TIMESTAMP '2024-04-01' - INTERVAL 6 DAY AS due
    FROM walk
)
SELECT report_type, window_start, window_end, if(due, 'Processado', 'A processar') AS status,
       if(due, count(ingest_id), NULL) AS position_count
FROM windows LEFT JOIN usable_positions ON position_time BETWEEN window_start AND window_end
GROUP BY report_type, window_start, window_end, due
