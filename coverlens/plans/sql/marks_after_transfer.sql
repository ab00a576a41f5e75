-- marks_after_transfer: reference result in DuckDB SQL over the exports registered as views.
WITH registrations AS (
  SELECT 'posting' AS source, id, staff_id, school_id, created_at FROM staff_registration WHERE school_id IS NOT NULL
  UNION ALL SELECT 'account', id, staff_id, school_id, created_at FROM users WHERE school_id IS NOT NULL
), authored AS (
  SELECT DISTINCT m.id, m.operator, m.created_at, p.staff_id, c.school_id AS class_school_id
  FROM marks m JOIN staff_registration p ON p.id = m.operator JOIN class_group c ON c.id = m.classGroupId
  WHERE c.school_id IS NOT NULL
), served AS (
  SELECT a.*, r.source, r.id AS registration_id, r.school_id AS serving_school_id, r.created_at AS since,
         row_number() OVER (PARTITION BY a.id ORDER BY r.created_at DESC, r.source, r.id DESC) AS n
  FROM authored a JOIN registrations r ON r.staff_id = a.staff_id AND r.created_at <= a.created_at
)
SELECT id AS mark_id, staff_id, created_at, class_school_id, source, registration_id, serving_school_id, since
FROM served WHERE n = 1 AND NOT (source = 'posting' AND registration_id = operator) AND serving_school_id <> class_school_id
