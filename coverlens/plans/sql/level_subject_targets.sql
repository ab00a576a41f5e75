-- level_subject_targets: reference result in DuckDB SQL over the exports registered as views.
WITH tgt AS (
  SELECT l.id AS level_id, l.short_name, l.title, t.subjects::BIGINT AS subjects, (t.subjects * 2)::BIGINT AS expected_per_class
  FROM levels l LEFT JOIN (VALUES ('PPR', 0), ('PR', 9), ('OL', 20), ('AL', 11), ('TVET', 25), ('TVETF', 25)) t(sn, subjects) ON t.sn = l.short_name
)
SELECT * FROM tgt
