-- access_reports_run: reference result in DuckDB SQL over the exports registered as views.
WITH people AS (SELECT * FROM ({registered_staff}) WHERE staff_id IS NOT NULL),
usable AS (
  SELECT DISTINCT m.id, strftime(m.created_at, '%Y-%m') AS month, p.*
  FROM marks m JOIN staff_registration r ON r.id = m.operator JOIN people p ON p.staff_id = r.staff_id
), active AS (
  SELECT month, district, sector, count(*) AS marks, count(DISTINCT staff_id) AS active, count(DISTINCT staff_id) FILTER (WHERE web = 1 AND ussd = 0) AS web_only,
    count(DISTINCT staff_id) FILTER (WHERE web = 0 AND ussd = 1) AS ussd_only, count(DISTINCT staff_id) FILTER (WHERE web = 1 AND ussd = 1) AS both_kinds,
    count(DISTINCT staff_id) FILTER (WHERE web = 0 AND ussd = 0) AS neither
  FROM (SELECT * FROM usable UNION ALL SELECT * REPLACE ('all' AS month) FROM usable) GROUP BY month, district, sector
), sectors AS (SELECT district, sector, count(*) AS people FROM people GROUP BY district, sector),
periods_of AS (SELECT month, district, sector FROM active UNION SELECT 'all', district, sector FROM sectors),
joined AS (
  SELECT p.month, p.district, p.sector, coalesce(marks, 0) AS marks, coalesce(active, 0) AS active, coalesce(web_only, 0) AS web_only,
    coalesce(ussd_only, 0) AS ussd_only, coalesce(both_kinds, 0) AS both, coalesce(neither, 0) AS neither, s.people
  FROM periods_of p LEFT JOIN active a ON a.month = p.month AND a.district IS NOT DISTINCT FROM p.district AND a.sector IS NOT DISTINCT FROM p.sector
  JOIN sectors s ON s.district IS NOT DISTINCT FROM p.district AND s.sector IS NOT DISTINCT FROM p.sector
)
SELECT *, active / people AS share,
  CASE WHEN month <> 'all' THEN active = max(active) FILTER (WHERE month <> 'all') OVER (PARTITION BY district, sector) END AS busiest
FROM joined
