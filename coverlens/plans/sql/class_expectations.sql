-- class_expectations: reference result in DuckDB SQL over the exports registered as views.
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
tgt AS (
  SELECT l.id AS level_id, l.short_name, l.title, t.subjects::BIGINT AS subjects, (t.subjects * 2)::BIGINT AS expected_per_class
  FROM levels l LEFT JOIN (VALUES ('PPR', 0), ('PR', 9), ('OL', 20), ('AL', 11), ('TVET', 25), ('TVETF', 25)) t(sn, subjects) ON t.sn = l.short_name
),
ce AS (
  SELECT cd.class_group_id, cd.stream, cd.grade_short AS grade, tgt.title AS level, tgt.subjects, tgt.expected_per_class AS expected,
         cd.school_code, cd.school_name, cd.ownership_type, cd.village, cd.cell, cd.sector, cd.district, cd.province
  FROM cd LEFT JOIN tgt ON tgt.level_id = cd.level_id
)
SELECT * FROM ce
