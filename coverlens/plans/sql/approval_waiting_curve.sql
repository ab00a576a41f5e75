-- approval_waiting_curve: reference result in DuckDB SQL over the exports registered as views.
WITH class_district AS (
  SELECT c.id, d.district FROM class_group c JOIN entity e ON e.id = c.school_id JOIN ({location_dim}) d ON d.village_id = e.location_id
), waits AS (
  SELECT DISTINCT m.id, d.district, m.approved_at IS NOT NULL AS approved,
         epoch_us(coalesce(m.approved_at, (SELECT greatest(max(created_at), max(approved_at)) FROM marks))) - epoch_us(m.created_at) AS t
  FROM marks m JOIN class_district d ON d.id = m.classGroupId
  WHERE d.district IS NOT NULL AND NOT coalesce(m.approved_at < m.created_at, m.status = 'REJECTED', false)
), times AS (
  SELECT district, t, count(*) FILTER (WHERE approved) AS a, sum(count(*)) OVER (PARTITION BY district ORDER BY t DESC) AS r FROM waits GROUP BY district, t
), curve AS (
  SELECT district, t, a, product(1 - a / r) OVER (PARTITION BY district ORDER BY t) AS s FROM times
), points AS (
  SELECT district, coalesce(min(s) FILTER (WHERE t <= 24 * 3600000000), 1) AS after_1_day,
         coalesce(min(s) FILTER (WHERE t <= 168 * 3600000000), 1) AS after_7_days, coalesce(min(s) FILTER (WHERE t <= 720 * 3600000000), 1) AS after_30_days,
         min(t) FILTER (WHERE s <= 0.5 + 1e-9) / 3600000000 AS median_hours
  FROM curve GROUP BY district
)
SELECT district, marks, waiting, after_1_day, after_7_days, after_30_days, median_hours
FROM points JOIN (SELECT district, count(*) AS marks, count(*) FILTER (WHERE NOT approved) AS waiting FROM waits GROUP BY district) USING (district)
