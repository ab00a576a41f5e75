-- location_subtree_counts: reference result in DuckDB SQL over the exports registered as views.
WITH RECURSIVE walk(id, cur, anc, nxt, broken, done) AS (
  SELECT id, id, []::BIGINT[], parent_id, false, parent_id IS NULL FROM locations
  UNION ALL
  SELECT w.id,
    CASE WHEN l.id IS NULL OR w.nxt = w.id OR list_contains(w.anc, w.nxt) THEN w.cur ELSE l.id END,
    CASE WHEN l.id IS NULL OR w.nxt = w.id OR list_contains(w.anc, w.nxt) THEN w.anc ELSE list_append(w.anc, l.id) END,
    CASE WHEN l.id IS NULL OR w.nxt = w.id OR list_contains(w.anc, w.nxt) THEN NULL ELSE l.parent_id END,
    l.id IS NULL OR w.nxt = w.id OR list_contains(w.anc, w.nxt),
    l.id IS NULL OR w.nxt = w.id OR list_contains(w.anc, w.nxt) OR l.parent_id IS NULL
  FROM walk w LEFT JOIN locations l ON l.id = w.nxt
  WHERE NOT w.done
)
, anc AS (SELECT id, anc FROM walk WHERE done),
cov AS (SELECT id AS node, unnest(list_prepend(id, anc)) AS covered FROM anc),
cls AS (SELECT school_id, count(*) AS n FROM class_group GROUP BY 1),
per AS (SELECT cov.covered, count(*) AS schools, coalesce(sum(cls.n), 0) AS classes
        FROM entity e JOIN cov ON cov.node = e.location_id LEFT JOIN cls ON cls.school_id = e.id GROUP BY 1)
SELECT l.id, l.location_type, coalesce(per.schools, 0)::BIGINT AS schools, coalesce(per.classes, 0)::BIGINT AS classes
FROM locations l LEFT JOIN per ON per.covered = l.id
