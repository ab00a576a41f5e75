-- location_ancestry_iterative: reference result in DuckDB SQL over the exports registered as views.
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
SELECT id, anc AS ancestors, len(anc)::INTEGER AS depth, coalesce(anc[-1], id) AS root_id, broken FROM walk WHERE done
