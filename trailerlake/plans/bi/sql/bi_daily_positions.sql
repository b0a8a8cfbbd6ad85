-- uses: usable_positions, bi_vehicles
-- Subscribed customers' positions in the daily windows that are due.
SELECT * FROM usable_positions
WHERE customer_id IN (SELECT customer_id FROM bi_vehicles)
  AND position_time BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-03-26 23:59:59'
