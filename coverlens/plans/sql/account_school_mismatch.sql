-- account_school_mismatch: reference result in DuckDB SQL over the exports registered as views.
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
act AS (SELECT * FROM staff_registration WHERE status = 'ACTIVE')
SELECT u.id AS user_id, u.staff_id, u.school_id, sp.district,
  (SELECT coalesce(list_sort(list_distinct(list(a.school_id) FILTER (a.school_id IS NOT NULL))), []) FROM act a WHERE a.staff_id = u.staff_id) AS posted_school_ids
FROM users u LEFT JOIN sp ON sp.school_id = u.school_id
WHERE u.school_id IS NOT NULL AND EXISTS (SELECT 1 FROM act a WHERE a.staff_id = u.staff_id)
  AND NOT EXISTS (SELECT 1 FROM act a WHERE a.staff_id = u.staff_id AND a.school_id = u.school_id)
