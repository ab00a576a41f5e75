-- submission_facts: reference result in DuckDB SQL over the exports registered as views.
WITH ld AS (
  SELECT v.id AS village_id, v.name AS village, v.code AS village_code,
         c.id AS cell_id, c.name AS cell, c.code AS cell_code,
         s.id AS sector_id, s.name AS sector, s.code AS sector_code,
         d.id AS district_id, d.name AS district, d.code AS district_code,
         p.id AS province_id, p.name AS province, p.code AS province_code
  FROM (SELECT * FROM locations WHERE location_type = 'VILLAGE') v
  LEFT JOIN (SELECT * FROM locations WHERE location_type = 'CELL') c ON c.id = v.parent_id
  LEFT JOIN (SELECT * FROM locations WHERE location_type = 'SECTOR') s ON s.id = c.parent_id
  LEFT JOIN (SELECT * FROM locations WHERE location_type = 'DISTRICT') d ON d.id = s.parent_id
  LEFT JOIN (SELECT * FROM locations WHERE location_type = 'PROVINCE') p ON p.id = d.parent_id
),
sp AS (
  SELECT e.id AS school_id, e.code AS school_code, e.full_name AS school_name, e.location_id, e.ownership_type,
         ld.village, ld.cell, ld.sector, ld.sector_code, ld.district, ld.district_code, ld.province
  FROM entity e LEFT JOIN ld ON ld.village_id = e.location_id
),
cd AS (
  SELECT cg.id AS class_group_id, cg.tag_name AS stream, g.name AS grade, g.short_name AS grade_short, g.level_id,
         sp.*
  FROM class_group cg LEFT JOIN grades g ON g.id = cg.grade_id LEFT JOIN sp ON sp.school_id = cg.school_id
),
dm AS (SELECT DISTINCT * FROM marks),
opd AS (SELECT r.id AS operator, r.staff_id, s.names AS teacher FROM staff_registration r LEFT JOIN staff s ON s.id = r.staff_id)
SELECT dm.id AS mark_id, dm.operator, dm.created_at, dm.classGroupId AS class_group_id, cd.stream, cd.grade,
  co.name AS course, py.name AS academic_year, pt.name AS academic_term,
  CASE dm.assessmentType WHEN 1 THEN 'Comprehensive assessment' WHEN 2 THEN 'Continuous Assessment' WHEN 3 THEN 'End of Term'
    WHEN 4 THEN 'End of Unit' WHEN 5 THEN 'Projects' WHEN 6 THEN 'Summative assessment' END AS assessment_type,
  cd.school_code, cd.school_name, cd.location_id, cd.village, cd.cell, cd.sector, cd.district, cd.district_code, cd.province,
  opd.staff_id, opd.teacher
FROM dm LEFT JOIN cd ON cd.class_group_id = dm.classGroupId LEFT JOIN courses co ON co.id = dm.courseId
LEFT JOIN periods py ON py.id = dm.academicYearId LEFT JOIN periods pt ON pt.id = dm.academicTermId
LEFT JOIN opd ON opd.operator = dm.operator
