-- course_coverage_by_level: reference result in DuckDB SQL over the exports registered as views.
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
)
, lc AS (SELECT cd.class_group_id, l.title AS level FROM cd JOIN levels l ON l.id = cd.level_id),
per AS (SELECT level, count(*) AS classes FROM lc GROUP BY level),
hit AS (
  SELECT lc.level, m.courseId, count(DISTINCT lc.class_group_id) AS classes_with_marks
  FROM marks m JOIN lc ON lc.class_group_id = m.classGroupId
  WHERE m.courseId IS NOT NULL AND m.academicTermId IN (SELECT id FROM periods WHERE name = 'Term 1/2022/23') GROUP BY ALL
)
SELECT hit.level, hit.courseId AS course_id, co.name AS course, hit.classes_with_marks, per.classes, hit.classes_with_marks / per.classes AS share
FROM hit JOIN per ON per.level = hit.level LEFT JOIN courses co ON co.id = hit.courseId
