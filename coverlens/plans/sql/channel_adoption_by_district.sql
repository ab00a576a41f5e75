-- channel_adoption_by_district: reference result in DuckDB SQL over the exports registered as views.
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
)
SELECT district, count(*) FILTER (WHERE web = 1 AND ussd = 0) AS web_only,
  count(*) FILTER (WHERE web = 0 AND ussd = 1) AS ussd_only, count(*) FILTER (WHERE web = 1 AND ussd = 1) AS both,
  count(*) FILTER (WHERE web = 0 AND ussd = 0) AS neither, count(*) AS total
FROM rs WHERE district IS NOT NULL GROUP BY district
