-- uses: open_requests, vehicle_devices
WITH changes AS (
    SELECT intervention_id, vehicle_id, h.status, h.updated_at::TIMESTAMP AS updated_at
    FROM interventions, unnest(status_history) AS history(h)
),
updated AS (
    SELECT request_id, intervention_id, max(updated_at) AS last_update
    FROM open_requests JOIN vehicles USING (partner_id) JOIN changes USING (vehicle_id)
    WHERE report_type = 'INTERVENTION'
      AND updated_at > date_from + INTERVAL 999 MILLISECOND
      AND updated_at <= date_to + INTERVAL 999 MILLISECOND
    GROUP BY ALL
),
quantities AS (
    SELECT intervention_id, w.category, w.action, count(*)::INT AS quantity
    FROM interventions, unnest(work_items) AS items(w)
    WHERE w.item_status <> 3 AND w.category IS NOT NULL AND w.action IS NOT NULL
    GROUP BY ALL
)
SELECT request_id, intervention_id, device_name, vehicle_id, intervention_type,
       coalesce(provider_id, 0) AS provider_id, coalesce(provider_name, '') AS provider_name,
       c.external_id AS customer_external_id, last_update, external_ids,
       (SELECT list(struct_pack(status, updated_at) ORDER BY updated_at, status)
        FROM changes h WHERE h.intervention_id = i.intervention_id) AS history,
       (SELECT list(struct_pack(category, action, quantity) ORDER BY category, action)
        FROM quantities q WHERE q.intervention_id = i.intervention_id) AS components,
       nullif(list_concat(
           if(mileage_value IS NULL OR mileage_unit IS NULL, [],
              [{'key': 'MILEAGE_VALUE', 'value': mileage_value::VARCHAR},
               {'key': 'MILEAGE_UNIT', 'value': mileage_unit}]),
           [{'key': 'COMMENT', 'value': r} FOR r IN remarks]), []) AS field_notes
FROM updated
JOIN interventions i USING (intervention_id)
JOIN vehicles USING (vehicle_id)
JOIN fleet_customers c USING (customer_id)
JOIN (SELECT DISTINCT vehicle_id, coalesce(device_name, '') AS device_name FROM vehicle_devices)
    USING (vehicle_id)
WHERE len(external_ids) > 0
