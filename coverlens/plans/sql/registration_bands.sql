-- registration_bands: reference result in DuckDB SQL over the exports registered as views.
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
       WHEN coverage > 0.7 AND coverage <= 100 THEN 'above 70%' END AS band FROM sr)
, ds AS (SELECT DISTINCT district FROM srb)
SELECT ds.district, b.band, b.band_order::INTEGER AS band_order,
  (SELECT count(*) FROM srb WHERE srb.district IS NOT DISTINCT FROM ds.district AND srb.band = b.band AND srb.school_code IS NOT NULL) AS schools
FROM ds CROSS JOIN (VALUES ('below 10%', 1), ('11%-30%', 2), ('31%-50%', 3), ('51%-70%', 4), ('above 70%', 5)) b(band, band_order)
