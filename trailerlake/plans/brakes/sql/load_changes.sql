-- The vehicles whose newest version changed their load settings.
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY version_no DESC) AS age
    FROM vehicle_versions
)
SELECT newest.vehicle_id, newest.date_from::TIMESTAMP AS change_time
FROM versions newest
LEFT JOIN versions older ON older.vehicle_id = newest.vehicle_id AND older.age = 2
WHERE newest.age = 1
  AND (newest.max_load_kg <> older.max_load_kg
       OR coalesce(newest.low_load, 0) <> coalesce(older.low_load, 0))
