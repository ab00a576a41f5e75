-- active_teachers_30_days: reference result in DuckDB SQL over the exports registered as views.
WITH class_district AS (
  SELECT c.id, d.district FROM class_group c JOIN entity e ON e.id = c.school_id JOIN ({location_dim}) d ON d.village_id = e.location_id
), active AS (
  SELECT DISTINCT d.district, p.staff_id, CAST(m.created_at AS DATE) AS day
  FROM marks m JOIN staff_registration p ON p.id = m.operator JOIN class_district d ON d.id = m.classGroupId
  WHERE p.staff_id IS NOT NULL AND d.district IS NOT NULL
), days AS (
  SELECT district, CAST(unnest(generate_series(min(day)::TIMESTAMP, (SELECT max(day) FROM active)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day
  FROM active GROUP BY district
)
SELECT d.district, d.day, count(DISTINCT a.staff_id) FILTER (WHERE a.day = d.day) AS today, count(DISTINCT a.staff_id) AS active
FROM days d LEFT JOIN active a ON a.district = d.district AND a.day BETWEEN d.day - 29 AND d.day
GROUP BY d.district, d.day
