-- uses: local_positions
SELECT DISTINCT run_day, customer_id, a.id AS asset_id, a.tag
FROM (SELECT *, unnest(flatten([w.content.vid FOR w IN payload_wsn])) AS a FROM local_positions)
JOIN (SELECT DATE '2024-03-01' + n::INT AS run_day FROM range(31) days(n))
  ON insert_day <= run_day AND local_day >= run_day - 1
WHERE a.status = 'active'
