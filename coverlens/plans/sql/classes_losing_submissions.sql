-- classes_losing_submissions: reference result in DuckDB SQL over the exports registered as views.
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
opd AS (SELECT r.id AS operator, r.staff_id, s.names AS teacher FROM staff_registration r LEFT JOIN staff s ON s.id = r.staff_id),
f AS (
  SELECT dm.classGroupId AS class_group_id, cd.school_code, list_filter([
    CASE WHEN cd.class_group_id IS NULL THEN 'class' END,
    CASE WHEN co.name IS NULL THEN 'course' END,
    CASE WHEN cd.class_group_id IS NOT NULL AND cd.grade IS NULL THEN 'grade' END,
    CASE WHEN cd.school_name IS NOT NULL AND (cd.province IS NULL OR cd.district IS NULL OR cd.district_code IS NULL) THEN 'place' END,
    CASE WHEN cd.class_group_id IS NOT NULL AND cd.school_name IS NULL THEN 'school' END,
    CASE WHEN cd.class_group_id IS NOT NULL AND cd.stream IS NULL THEN 'stream' END,
    CASE WHEN opd.teacher IS NULL THEN 'teacher' END,
    CASE WHEN dm.assessmentType IS NULL OR dm.assessmentType NOT BETWEEN 1 AND 6 THEN 'type' END], lambda x: x IS NOT NULL) AS lacks
  FROM dm LEFT JOIN cd ON cd.class_group_id = dm.classGroupId LEFT JOIN courses co ON co.id = dm.courseId
  LEFT JOIN opd ON opd.operator = dm.operator
  JOIN periods pt ON pt.id = dm.academicTermId AND pt.name = 'Term 1/2022/23'
)
SELECT class_group_id, max(school_code) AS school_code, count(*) AS marks, count(*) FILTER (len(lacks) > 0) AS lost,
  list_sort(list_distinct(flatten(list(lacks)))) AS reasons
FROM f GROUP BY class_group_id HAVING count(*) FILTER (len(lacks) > 0) > 0
