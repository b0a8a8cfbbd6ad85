-- Each device of each vehicle.
SELECT vehicle_id, product.placement,
       if(product.model_name ILIKE '%TCU%', 'LDL_CRCU2_', 'LDL_CRCU1_') || product.serial
           AS device_name,
       coalesce(product.status_tag = 'RT_ENT_EQUIP_STATUS_INSTALLED', false) AS installed
FROM (SELECT vehicle_id, unnest(products) AS product FROM vehicles)
WHERE product.classification = 'EQ'
