-- completion_after_changes: reference result in DuckDB SQL over the exports registered as views.
-- Recounts all marks from all versions received up to each delivery.
WITH versions AS (
  SELECT DISTINCT id, classGroupId, academicTermId, assessmentType, false AS withdrawn, 0 AS delivery, TIMESTAMP '1900-01-01' AS updated_at FROM marks
  UNION SELECT DISTINCT id, classGroupId, academicTermId, assessmentType, coalesce(withdrawn, false), delivery, updated_at FROM mark_changes
), deliveries AS (SELECT DISTINCT delivery AS upto FROM versions),
held AS (
  SELECT upto, arg_max(struct_pack(c := classGroupId, t := academicTermId, a := assessmentType, w := withdrawn), (updated_at, delivery)) AS v
  FROM versions JOIN deliveries ON delivery <= upto GROUP BY upto, id
), counted AS (
  SELECT upto, v.c AS class_group_id, count(*) AS n FROM held
  WHERE v.t IN (SELECT id FROM periods WHERE name = 'Term 1/2022/23') AND v.a BETWEEN 1 AND 6 AND NOT v.w GROUP BY upto, v.c
), every AS (
  SELECT upto AS delivery, class_group_id, expected, coalesce(n, 0) AS submitted
  FROM deliveries CROSS JOIN ({class_expectations}) e LEFT JOIN counted USING (upto, class_group_id)
)
SELECT delivery, class_group_id, submitted, change, expected, CASE WHEN expected > 0 THEN submitted / expected END AS completion
FROM (SELECT *, submitted - lag(submitted, 1, 0) OVER (PARTITION BY class_group_id ORDER BY delivery) AS change FROM every)
WHERE delivery = 0 OR change <> 0
