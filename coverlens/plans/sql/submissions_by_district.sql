-- submissions_by_district: reference result in DuckDB SQL over the exports registered as views.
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
tm AS (SELECT * FROM dm WHERE academicTermId IN (SELECT id FROM periods WHERE name IN ('Term 1/2022/23')))
SELECT cd.province, cd.district, CASE WHEN count(*) FILTER (WHERE assessmentType = 1) > 0 THEN count(*) FILTER (WHERE assessmentType = 1) END AS comprehensive_assessment,
       CASE WHEN count(*) FILTER (WHERE assessmentType = 2) > 0 THEN count(*) FILTER (WHERE assessmentType = 2) END AS continuous_assessment,
       CASE WHEN count(*) FILTER (WHERE assessmentType = 3) > 0 THEN count(*) FILTER (WHERE assessmentType = 3) END AS end_of_term,
       CASE WHEN count(*) FILTER (WHERE assessmentType = 4) > 0 THEN count(*) FILTER (WHERE assessmentType = 4) END AS end_of_unit,
       CASE WHEN count(*) FILTER (WHERE assessmentType = 5) > 0 THEN count(*) FILTER (WHERE assessmentType = 5) END AS projects,
       CASE WHEN count(*) FILTER (WHERE assessmentType = 6) > 0 THEN count(*) FILTER (WHERE assessmentType = 6) END AS summative_assessment
FROM tm JOIN cd ON cd.class_group_id = tm.classGroupId
WHERE cd.province IS NOT NULL AND cd.district IS NOT NULL AND tm.assessmentType BETWEEN 1 AND 6 GROUP BY ALL
