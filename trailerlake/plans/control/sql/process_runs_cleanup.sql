SELECT process_name, parameters, filter_start::TIMESTAMP AS filter_start,
       filter_end::TIMESTAMP AS filter_end, started_at::TIMESTAMP AS started_at,
       finished_at::TIMESTAMP AS finished_at,
       rank() OVER (PARTITION BY process_name, parameters ORDER BY started_at DESC NULLS LAST)::INT
           AS run_rank
FROM process_runs
QUALIFY run_rank <= 30
