-- teacher_course_load: reference result in DuckDB SQL over the exports registered as views.
WITH dm AS (SELECT DISTINCT * FROM marks),
tm AS (SELECT * FROM dm WHERE academicTermId IN (SELECT id FROM periods WHERE name IN ('Term 1/2022/23'))),
opd AS (SELECT r.id AS operator, r.staff_id, s.names AS teacher FROM staff_registration r LEFT JOIN staff s ON s.id = r.staff_id)
SELECT tm.operator, opd.teacher, count(DISTINCT tm.classGroupId) AS classes,
  count(DISTINCT (tm.classGroupId, tm.courseId)) FILTER (WHERE tm.courseId IS NOT NULL) AS pairs, count(*) AS submissions
FROM tm LEFT JOIN opd ON opd.operator = tm.operator WHERE tm.operator IS NOT NULL GROUP BY tm.operator, opd.teacher
