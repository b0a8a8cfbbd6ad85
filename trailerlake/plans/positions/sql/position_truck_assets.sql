-- uses: timeline
SELECT vehicle_id, position_time,
       coalesce(list_contains(v.services, 'WEB_OPC_FTRUCK'), false) AS first_slot_only,
       coalesce([a.id FOR a IN if(first_slot_only, wsn.vid[1:1], wsn.vid)
                 IF a.status = 'active'][1], 0) AS truck_id,
       coalesce([a.id FOR a IN wsn.vid IF a.id IS NOT NULL], []) AS asset_ids
FROM timeline LEFT JOIN vehicles v USING (vehicle_id)
