SELECT process_name, parameters,
       coalesce(max(filter_end)::TIMESTAMP, TIMESTAMP '2024-03-31') AS window_start,
       TIMESTAMP '2024-04-01' AS window_end, max(filter_end) IS NULL AS defaulted
FROM process_runs
GROUP BY process_name, parameters
