-- uses: vehicle_devices
SELECT vehicle_id, device_name, partner_id, customer_id, installed, external_id,
       plate || '/' || fleet_number AS vehicle_label
FROM (
    SELECT vehicle_id, device_name, bool_or(installed) AS installed
    FROM vehicle_devices WHERE device_name IS NOT NULL GROUP BY ALL
)
JOIN vehicles USING (vehicle_id)
LEFT JOIN (
    SELECT vehicle_id,
           first(e.id ORDER BY CASE e.name WHEN 'EMC2' THEN 1 WHEN 'TYC' THEN 2 ELSE 3 END, e.id)
               AS external_id
    FROM (SELECT vehicle_id, unnest(external_ids) AS e FROM vehicles)
    WHERE e.id IS NOT NULL GROUP BY ALL
) USING (vehicle_id)
