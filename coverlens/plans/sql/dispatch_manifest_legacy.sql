-- dispatch_manifest_legacy: reference result in DuckDB SQL over the exports registered as views.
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
rs AS (
  SELECT u.id AS user_id, u.staff_id, u.school_id, u.staff_type,
         CASE WHEN u.password IS NULL THEN 0 ELSE 1 END AS web, CASE WHEN u.ussd_pin IS NULL THEN 0 ELSE 1 END AS ussd,
         sp.school_code, sp.village, sp.cell, sp.sector, sp.district, sp.province
  FROM (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY id) = 1) u
  LEFT JOIN sp ON sp.school_id = u.school_id
),
scc AS (
  SELECT school_code, village, cell, sector, district, count(*) AS registered,
         count(*) FILTER (WHERE ussd = 1) AS ussd, count(*) FILTER (WHERE web = 1) AS web
  FROM rs WHERE school_code IS NOT NULL AND village IS NOT NULL AND cell IS NOT NULL AND sector IS NOT NULL AND district IS NOT NULL
  GROUP BY ALL
),
pp AS (SELECT substr(school_code, 1, 4) AS prefix, sector, district, count(*) AS n FROM scc GROUP BY ALL),
geo AS (
  SELECT prefix, arg_min(sector, (-n, sector, district)) AS sector, arg_min(district, (-n, sector, district)) AS district,
         sum(n)::BIGINT AS rows, count(*) AS pairs
  FROM pp GROUP BY prefix
),
sh AS (SELECT DISTINCT ON (book, sheet, row_num) * FROM sheet_rows WHERE book LIKE 'school\_headcount\_%.xlsx' ESCAPE '\' AND sheet = 'Teachers per school'),
hdr AS (SELECT book, sheet, list_transform(cells, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS h FROM sh WHERE row_num = 1),
body AS (SELECT sh.*, hdr.h FROM sh LEFT JOIN hdr USING (book, sheet) WHERE sh.row_num <> 1),
shi AS (
  SELECT book, row_num, regexp_replace(cells[coalesce(nullif(list_position(h, 'school_code'), 0), 1)], '^\s+|\s+$', '', 'g') AS school_code, regexp_replace(cells[coalesce(nullif(list_position(h, 'school_name'), 0), 2)], '^\s+|\s+$', '', 'g') AS school_name,
         CASE WHEN cells[coalesce(nullif(list_position(h, 'numberofstaff'), 0), 3)] IS NULL OR lower(regexp_replace(cells[coalesce(nullif(list_position(h, 'numberofstaff'), 0), 3)], '^\s+|\s+$', '', 'g')) IN ('', 'null', 'na', 'n/a', 'nan') THEN NULL
       ELSE TRY_CAST(regexp_extract(replace(regexp_replace(cells[coalesce(nullif(list_position(h, 'numberofstaff'), 0), 3)], '^\s+|\s+$', '', 'g'), ',', ''), '^([0-9]+)(\.0)?$', 1) AS BIGINT) END AS headcount
  FROM body WHERE regexp_matches(regexp_replace(cells[coalesce(nullif(list_position(h, 'school_code'), 0), 1)], '^\s+|\s+$', '', 'g'), '^[0-9]+$')
),
mt AS (
  SELECT shi.*, x.registered, x.pl.village AS m_village, x.pl.cell AS m_cell, x.pl.sector AS m_sector, x.pl.district AS m_district
  FROM shi LEFT JOIN (
    SELECT regexp_replace(school_code, '^\s+|\s+$', '', 'g') AS code, sum(registered)::BIGINT AS registered,
           min(struct_pack(village := village, cell := cell, sector := sector, district := district)) AS pl
    FROM scc GROUP BY 1
  ) x ON x.code = shi.school_code
),
sr AS (
  SELECT CASE WHEN mt.registered IS NOT NULL THEN m_district ELSE geo.district END AS district,
         CASE WHEN mt.registered IS NOT NULL THEN m_sector ELSE geo.sector END AS sector,
         m_village AS village, m_cell AS cell, school_code, school_name, headcount,
         coalesce(mt.registered, 0)::BIGINT AS registered,
         (headcount - coalesce(mt.registered, 0))::BIGINT AS shortfall,
         CASE WHEN headcount IS NULL THEN 0.0 WHEN headcount = 0 AND coalesce(mt.registered, 0) = 0 THEN 0.0
              WHEN headcount = 0 THEN NULL ELSE coalesce(mt.registered, 0) / headcount END AS coverage,
         book, row_num
  FROM mt LEFT JOIN geo ON geo.prefix = substr(mt.school_code, 1, 4)
),
srb AS (SELECT *, CASE WHEN coverage > -0.01 AND coverage <= 0.1 THEN 'below 10%' WHEN coverage > 0.1 AND coverage <= 0.3 THEN '11%-30%'
       WHEN coverage > 0.3 AND coverage <= 0.5 THEN '31%-50%' WHEN coverage > 0.5 AND coverage <= 0.7 THEN '51%-70%'
       WHEN coverage > 0.7 AND coverage <= 100 THEN 'above 70%' END AS band FROM sr),
dm AS (SELECT DISTINCT * FROM marks),
cd AS (
  SELECT cg.id AS class_group_id, cg.tag_name AS stream, g.name AS grade, g.short_name AS grade_short, g.level_id,
         sp.*
  FROM class_group cg LEFT JOIN grades g ON g.id = cg.grade_id LEFT JOIN sp ON sp.school_id = cg.school_id
),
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
),
c_sh AS (SELECT DISTINCT ON (book, sheet, row_num) * FROM sheet_rows WHERE book = 'inspector_contacts.xlsx' AND sheet = 'Sheet1'),
c_hdr AS (SELECT book, sheet, list_transform(cells, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS h FROM c_sh WHERE row_num = 1),
c_body AS (SELECT c_sh.*, c_hdr.h FROM c_sh LEFT JOIN c_hdr USING (book, sheet) WHERE c_sh.row_num <> 1),
ci AS (
  SELECT row_num, regexp_replace(cells[coalesce(nullif(list_position(h, 'district'), 0), 1)], '^\s+|\s+$', '', 'g') AS district, regexp_replace(cells[coalesce(nullif(list_position(h, 'email adrress'), 0), 2)], '^\s+|\s+$', '', 'g') AS email,
         lower(regexp_replace(cells[coalesce(nullif(list_position(h, 'district'), 0), 1)], '^\s+|\s+$', '', 'g')) AS district_key
  FROM c_body WHERE coalesce(regexp_replace(cells[coalesce(nullif(list_position(h, 'district'), 0), 1)], '^\s+|\s+$', '', 'g'), '') <> '' AND coalesce(regexp_replace(cells[coalesce(nullif(list_position(h, 'email adrress'), 0), 2)], '^\s+|\s+$', '', 'g'), '') <> ''
)
, rd AS (
  SELECT DISTINCT district, 'school_registration' AS report FROM srb WHERE district IS NOT NULL
  UNION SELECT DISTINCT district, 'registration_bands' FROM srb WHERE district IS NOT NULL
  UNION SELECT DISTINCT district, 'level_completion' FROM cc WHERE district IS NOT NULL AND level IS NOT NULL
  UNION SELECT DISTINCT district, 'school_completion' FROM cc WHERE district IS NOT NULL AND sector IS NOT NULL AND cell IS NOT NULL
    AND village IS NOT NULL AND level IS NOT NULL AND school_code IS NOT NULL AND school_name IS NOT NULL AND ownership_type IS NOT NULL
), files AS (SELECT district, report, district || ' ' || report || '_' || strftime(current_date, '%d_%b') || '.csv' AS file FROM rd)
SELECT ci.row_num, ci.district, ci.email, list_sort(list(files.file)) AS attachments,
  count(*) FILTER (WHERE files.district <> ci.district) AS misrouted
FROM ci JOIN files ON contains(files.file, ci.district) AND contains(files.file, strftime(current_date, '%d_%b'))
GROUP BY ci.row_num, ci.district, ci.email
