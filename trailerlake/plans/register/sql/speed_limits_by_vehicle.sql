SELECT DISTINCT vehicle_id, limit_value AS speed_limit
FROM usage_policies p
JOIN vehicles v ON p.group_id = v.group_id OR (p.group_id IS NULL AND p.subgroup_id = v.subgroup_id)
WHERE restriction_type = 1 AND policy_deleted_at IS NULL AND group_deleted_at IS NULL
