-- uses: vehicle_devices
WITH RECURSIVE upward AS (
    SELECT customer_id AS owner_id, customer_id, parent_id, [customer_id] AS path
    FROM fleet_customers
    UNION ALL
    SELECT u.owner_id, c.customer_id, c.parent_id, list_append(u.path, c.customer_id)
    FROM upward u JOIN fleet_customers c ON c.customer_id = u.parent_id
    WHERE NOT list_contains(u.path, c.customer_id)
)
SELECT u.customer_id, vehicle_id, owner_id, (len(path) - 1)::INT AS depth
FROM upward u JOIN vehicles v ON v.customer_id = u.owner_id
WHERE deleted_at IS NULL
  AND vehicle_id IN (SELECT vehicle_id FROM vehicle_devices WHERE placement = 'IN_VEHICLE')
