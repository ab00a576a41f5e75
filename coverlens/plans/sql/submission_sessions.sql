-- submission_sessions: reference result in DuckDB SQL over the exports registered as views.
WITH dm AS (SELECT DISTINCT id, operator, created_at, classGroupId FROM marks WHERE operator IS NOT NULL),
s AS (
  SELECT *, row_number() OVER (PARTITION BY operator ORDER BY created_at) AS n
  FROM (SELECT DISTINCT operator, created_at FROM dm) d
  WHERE NOT EXISTS (SELECT 1 FROM dm e WHERE e.operator = d.operator AND e.created_at < d.created_at
                    AND e.created_at >= d.created_at - INTERVAL 30 MINUTE)
)
SELECT dm.operator, min(dm.created_at) AS started_at, max(dm.created_at) AS ended_at, count(DISTINCT dm.id) AS marks,
  count(DISTINCT dm.classGroupId) AS classes, count(DISTINCT c.school_id) AS schools
FROM dm ASOF JOIN s ON s.operator = dm.operator AND dm.created_at >= s.created_at
LEFT JOIN class_group c ON c.id = dm.classGroupId
GROUP BY dm.operator, s.n
