-- class_completion: reference result in DuckDB SQL over the exports registered as views.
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
tm AS (SELECT * FROM dm WHERE academicTermId IN (SELECT id FROM periods WHERE name IN ('Term 1/2022/23'))),
opd AS (SELECT r.id AS operator, r.staff_id, s.names AS teacher FROM staff_registration r LEFT JOIN staff s ON s.id = r.staff_id),
sbcc AS (
  SELECT cd.province, cd.district, cd.district_code, cd.school_name, cd.grade, cd.stream, cd.class_group_id, opd.teacher, co.name AS course,
       count(*) FILTER (WHERE assessmentType = 1) AS comprehensive_assessment,
       count(*) FILTER (WHERE assessmentType = 2) AS continuous_assessment,
       count(*) FILTER (WHERE assessmentType = 3) AS end_of_term,
       count(*) FILTER (WHERE assessmentType = 4) AS end_of_unit,
       count(*) FILTER (WHERE assessmentType = 5) AS projects,
       count(*) FILTER (WHERE assessmentType = 6) AS summative_assessment,
       count(*)::BIGINT AS submitted
  FROM tm JOIN cd ON cd.class_group_id = tm.classGroupId JOIN opd ON opd.operator = tm.operator JOIN courses co ON co.id = tm.courseId
  WHERE tm.assessmentType BETWEEN 1 AND 6
    AND cd.province IS NOT NULL AND cd.district IS NOT NULL AND cd.district_code IS NOT NULL AND cd.school_name IS NOT NULL
    AND cd.grade IS NOT NULL AND cd.stream IS NOT NULL AND opd.teacher IS NOT NULL AND co.name IS NOT NULL
  GROUP BY ALL
),
tgt AS (
  SELECT l.id AS level_id, l.short_name, l.title, t.subjects::BIGINT AS subjects, (t.subjects * 2)::BIGINT AS expected_per_class
  FROM levels l LEFT JOIN (VALUES ('PPR', 0), ('PR', 9), ('OL', 20), ('AL', 11), ('TVET', 25), ('TVETF', 25)) t(sn, subjects) ON t.sn = l.short_name
),
ce AS (
  SELECT cd.class_group_id, cd.stream, cd.grade_short AS grade, tgt.title AS level, tgt.subjects, tgt.expected_per_class AS expected,
         cd.school_code, cd.school_name, cd.ownership_type, cd.village, cd.cell, cd.sector, cd.district, cd.province
  FROM cd LEFT JOIN tgt ON tgt.level_id = cd.level_id
),
cc AS (
  SELECT ce.class_group_id, ce.province, ce.district, ce.sector, ce.cell, ce.village, ce.level, ce.school_code, ce.school_name,
         ce.ownership_type, ce.stream, ce.grade, ce.subjects,
         coalesce(x.comprehensive_assessment, 0)::BIGINT AS comprehensive_assessment,
         coalesce(x.continuous_assessment, 0)::BIGINT AS continuous_assessment,
         coalesce(x.end_of_term, 0)::BIGINT AS end_of_term,
         coalesce(x.end_of_unit, 0)::BIGINT AS end_of_unit,
         coalesce(x.projects, 0)::BIGINT AS projects,
         coalesce(x.summative_assessment, 0)::BIGINT AS summative_assessment,
         coalesce(x.submitted, 0)::BIGINT AS submitted, ce.expected,
         CASE WHEN ce.expected IS NULL OR ce.expected = 0 THEN NULL ELSE coalesce(x.submitted, 0) / ce.expected END AS completion
  FROM ce LEFT JOIN (
    SELECT class_group_id, sum(comprehensive_assessment) AS comprehensive_assessment, sum(continuous_assessment) AS continuous_assessment, sum(end_of_term) AS end_of_term, sum(end_of_unit) AS end_of_unit, sum(projects) AS projects, sum(summative_assessment) AS summative_assessment, sum(submitted) AS submitted
    FROM sbcc GROUP BY class_group_id) x ON x.class_group_id = ce.class_group_id
)
SELECT * FROM cc
