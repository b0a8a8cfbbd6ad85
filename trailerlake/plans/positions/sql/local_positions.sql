-- uses: usable_positions
SELECT p.*, v.gmt_bucket,
       strftime(timezone(coalesce(v.timezone, 'UTC'), timezone('UTC', position_time)),
                '%Y-%m-%d %H:%M:%S') AS local_time,
       local_time::TIMESTAMP::DATE AS local_day,
       coalesce(replace(v.timezone, '/', '-'), 'without-gmt') AS zone_slug
FROM usable_positions p LEFT JOIN vehicles v USING (vehicle_id)
