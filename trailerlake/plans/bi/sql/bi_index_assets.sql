-- uses: bi_daily_positions
SELECT DISTINCT vehicle_id, position_time, a.index AS asset_index, a.id AS asset_id, a.tag,
       a.battery_status
FROM bi_daily_positions
LEFT JOIN unnest(payload_wsn) AS networks(w) ON true
LEFT JOIN unnest(w.content.vid) AS assets(a) ON true
