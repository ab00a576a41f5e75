-- location_tree_check: reference result in DuckDB SQL over the exports registered as views.
WITH n AS (
  SELECT c.id, c.location_type, c.parent_id, p.id AS pid, p.location_type AS ptype,
         c.location_type IN ('PROVINCE', 'DISTRICT', 'SECTOR', 'CELL', 'VILLAGE') AS known
  FROM locations c LEFT JOIN locations p ON p.id = c.parent_id
)
SELECT id, location_type, parent_id, 'unknown_type' AS problem FROM n WHERE NOT known
UNION ALL SELECT id, location_type, parent_id, 'no_parent' FROM n WHERE known AND location_type <> 'PROVINCE' AND parent_id IS NULL
UNION ALL SELECT id, location_type, parent_id, 'province_with_parent' FROM n WHERE known AND location_type = 'PROVINCE' AND parent_id IS NOT NULL
UNION ALL SELECT id, location_type, parent_id, 'missing_parent' FROM n WHERE known AND parent_id IS NOT NULL AND pid IS NULL
UNION ALL SELECT id, location_type, parent_id, 'wrong_parent_level' FROM n
  WHERE known AND pid IS NOT NULL
    AND ptype IS DISTINCT FROM CASE location_type WHEN 'DISTRICT' THEN 'PROVINCE' WHEN 'SECTOR' THEN 'DISTRICT'
                                                 WHEN 'CELL' THEN 'SECTOR' WHEN 'VILLAGE' THEN 'CELL' END
