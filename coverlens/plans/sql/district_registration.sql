-- district_registration: reference result in DuckDB SQL over the exports registered as views.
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
sh AS (SELECT DISTINCT ON (book, sheet, row_num) * FROM sheet_rows WHERE book = 'district_headcount.xlsx' AND sheet = 'District totals'),
hdr AS (SELECT book, sheet, list_transform(cells, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS h FROM sh WHERE row_num = 1),
body AS (SELECT sh.*, hdr.h FROM sh LEFT JOIN hdr USING (book, sheet) WHERE sh.row_num <> 1),
dhi AS (
  SELECT row_num, regexp_replace(cells[coalesce(nullif(list_position(h, 'district_code'), 0), 1)], '^\s+|\s+$', '', 'g') AS district_code, CASE WHEN cells[coalesce(nullif(list_position(h, 'number of teachers'), 0), 2)] IS NULL OR lower(regexp_replace(cells[coalesce(nullif(list_position(h, 'number of teachers'), 0), 2)], '^\s+|\s+$', '', 'g')) IN ('', 'null', 'na', 'n/a', 'nan') THEN NULL
       ELSE TRY_CAST(regexp_extract(replace(regexp_replace(cells[coalesce(nullif(list_position(h, 'number of teachers'), 0), 2)], '^\s+|\s+$', '', 'g'), ',', ''), '^([0-9]+)(\.0)?$', 1) AS BIGINT) END AS headcount
  FROM body WHERE regexp_matches(regexp_replace(cells[coalesce(nullif(list_position(h, 'district_code'), 0), 1)], '^\s+|\s+$', '', 'g'), '^[0-9]+$')
)
, reg AS (
  SELECT province, district, count(*) AS registered FROM rs WHERE province IS NOT NULL AND district IS NOT NULL GROUP BY ALL
), hc AS (
  SELECT l.name, sum(dhi.headcount)::BIGINT AS headcount
  FROM locations l JOIN dhi ON dhi.district_code = l.code WHERE l.location_type = 'DISTRICT' GROUP BY l.name
)
SELECT reg.province, reg.district, reg.registered, hc.headcount,
  CASE WHEN hc.headcount IS NULL OR hc.headcount = 0 THEN NULL ELSE reg.registered / hc.headcount END AS coverage,
  (hc.headcount - reg.registered)::BIGINT AS shortfall
FROM reg LEFT JOIN hc ON hc.name = reg.district
