SELECT vehicle_id, customer_id
FROM vehicles
WHERE customer_id IS NOT NULL AND list_contains([p.product_code FOR p IN products], 'MS3680SW')
