-- teachers_without_submissions: reference result in DuckDB SQL over the exports registered as views.
SELECT r.id AS registration_id, r.staff_id, s.names AS teacher, r.school_id, e.code AS school_code
FROM staff_registration r LEFT JOIN staff s ON s.id = r.staff_id LEFT JOIN entity e ON e.id = r.school_id
WHERE r.status = 'ACTIVE' AND r.position = 'TEACHER'
  AND r.id NOT IN (SELECT operator FROM marks WHERE operator IS NOT NULL
                   AND academicTermId IN (SELECT id FROM periods WHERE name = 'Term 1/2022/23'))
