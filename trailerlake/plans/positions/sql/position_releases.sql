-- uses: usable_positions
-- The release label of each position with a known software version.
SELECT ingest_id, digits[:-3] || '/' || digits[-2] || '.' || digits[-1] AS own_release
FROM (
    SELECT ingest_id, printf('%02x', try_cast(software_version AS BIGINT)) AS digits
    FROM usable_positions
    WHERE regexp_full_match(software_version, '[0-9]{1,18}')
      AND try_cast(software_version AS BIGINT) > 0
)
