-- school_place_repair: reference result in DuckDB SQL over the exports registered as views.
WITH RECURSIVE walk AS (
  SELECT id AS start, id AS node, parent_id, upper(location_type) AS type, 0 AS steps, [id] AS seen FROM locations
  UNION ALL
  SELECT w.start, l.id, l.parent_id, upper(l.location_type), w.steps + 1, list_append(w.seen, l.id)
  FROM walk w JOIN locations l ON l.id = w.parent_id
  WHERE w.type IS DISTINCT FROM 'SECTOR' AND NOT list_contains(w.seen, l.id)
),
by_location AS (SELECT start, node FROM walk WHERE type = 'SECTOR'),
by_code AS (SELECT code, min(id) AS node FROM locations WHERE upper(location_type) = 'SECTOR' GROUP BY code),
found AS (
  SELECT e.id AS school_id, e.code AS school_code, coalesce(a.node, b.node) AS sector_id,
         CASE WHEN a.node IS NOT NULL THEN 'location' WHEN b.node IS NOT NULL THEN 'code' END AS source
  FROM entity e
  LEFT JOIN by_location a ON a.start = e.location_id
  LEFT JOIN by_code b ON b.code = left(regexp_replace(e.code, '^\s+|\s+$', '', 'g'), 4)
)
SELECT school_id, school_code, sector_id, s.name AS sector, d.name AS district,
       CASE WHEN d.name IS NOT NULL THEN p.name END AS province, source
FROM found f
LEFT JOIN locations s ON s.id = f.sector_id
LEFT JOIN locations d ON d.id = s.parent_id AND upper(d.location_type) = 'DISTRICT'
LEFT JOIN locations p ON p.id = d.parent_id AND upper(p.location_type) = 'PROVINCE'
