-- reference_integrity_report: reference result in DuckDB SQL over the exports registered as views.
SELECT 'marks.classGroupId' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
  count(DISTINCT c.classGroupId) FILTER (WHERE p.id IS NULL) AS orphan_keys
FROM marks c LEFT JOIN (SELECT DISTINCT id FROM class_group) p ON p.id = c.classGroupId WHERE c.classGroupId IS NOT NULL
UNION ALL
SELECT 'marks.courseId' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
  count(DISTINCT c.courseId) FILTER (WHERE p.id IS NULL) AS orphan_keys
FROM marks c LEFT JOIN (SELECT DISTINCT id FROM courses) p ON p.id = c.courseId WHERE c.courseId IS NOT NULL
UNION ALL
SELECT 'marks.academicTermId' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
  count(DISTINCT c.academicTermId) FILTER (WHERE p.id IS NULL) AS orphan_keys
FROM marks c LEFT JOIN (SELECT DISTINCT id FROM periods) p ON p.id = c.academicTermId WHERE c.academicTermId IS NOT NULL
UNION ALL
SELECT 'marks.academicYearId' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
  count(DISTINCT c.academicYearId) FILTER (WHERE p.id IS NULL) AS orphan_keys
FROM marks c LEFT JOIN (SELECT DISTINCT id FROM periods) p ON p.id = c.academicYearId WHERE c.academicYearId IS NOT NULL
UNION ALL
SELECT 'marks.operator' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
  count(DISTINCT c.operator) FILTER (WHERE p.id IS NULL) AS orphan_keys
FROM marks c LEFT JOIN (SELECT DISTINCT id FROM staff_registration) p ON p.id = c.operator WHERE c.operator IS NOT NULL
UNION ALL
SELECT 'marks.approved_by' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
  count(DISTINCT c.approved_by) FILTER (WHERE p.id IS NULL) AS orphan_keys
FROM marks c LEFT JOIN (SELECT DISTINCT id FROM users) p ON p.id = c.approved_by WHERE c.approved_by IS NOT NULL
UNION ALL
SELECT 'class_group.school_id' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
  count(DISTINCT c.school_id) FILTER (WHERE p.id IS NULL) AS orphan_keys
FROM class_group c LEFT JOIN (SELECT DISTINCT id FROM entity) p ON p.id = c.school_id WHERE c.school_id IS NOT NULL
UNION ALL
SELECT 'users.school_id' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
  count(DISTINCT c.school_id) FILTER (WHERE p.id IS NULL) AS orphan_keys
FROM users c LEFT JOIN (SELECT DISTINCT id FROM entity) p ON p.id = c.school_id WHERE c.school_id IS NOT NULL
UNION ALL
SELECT 'staff_registration.school_id' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
  count(DISTINCT c.school_id) FILTER (WHERE p.id IS NULL) AS orphan_keys
FROM staff_registration c LEFT JOIN (SELECT DISTINCT id FROM entity) p ON p.id = c.school_id WHERE c.school_id IS NOT NULL
UNION ALL
SELECT 'class_group.grade_id' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
  count(DISTINCT c.grade_id) FILTER (WHERE p.id IS NULL) AS orphan_keys
FROM class_group c LEFT JOIN (SELECT DISTINCT id FROM grades) p ON p.id = c.grade_id WHERE c.grade_id IS NOT NULL
UNION ALL
SELECT 'users.staff_id' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
  count(DISTINCT c.staff_id) FILTER (WHERE p.id IS NULL) AS orphan_keys
FROM users c LEFT JOIN (SELECT DISTINCT id FROM staff) p ON p.id = c.staff_id WHERE c.staff_id IS NOT NULL
UNION ALL
SELECT 'staff_registration.staff_id' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
  count(DISTINCT c.staff_id) FILTER (WHERE p.id IS NULL) AS orphan_keys
FROM staff_registration c LEFT JOIN (SELECT DISTINCT id FROM staff) p ON p.id = c.staff_id WHERE c.staff_id IS NOT NULL
UNION ALL
SELECT 'entity.location_id' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
  count(DISTINCT c.location_id) FILTER (WHERE p.id IS NULL) AS orphan_keys
FROM entity c LEFT JOIN (SELECT DISTINCT id FROM locations) p ON p.id = c.location_id WHERE c.location_id IS NOT NULL
UNION ALL
SELECT 'grades.level_id' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows,
  count(DISTINCT c.level_id) FILTER (WHERE p.id IS NULL) AS orphan_keys
FROM grades c LEFT JOIN (SELECT DISTINCT id FROM levels) p ON p.id = c.level_id WHERE c.level_id IS NOT NULL
