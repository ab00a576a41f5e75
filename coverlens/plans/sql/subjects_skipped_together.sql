-- subjects_skipped_together: reference result in DuckDB SQL over the exports registered as views.
WITH entered AS (
  SELECT DISTINCT g.level_id, k.id AS class, c.id AS course
  FROM marks m JOIN class_group k ON k.id = m.classGroupId JOIN grades g ON g.id = k.grade_id
  JOIN courses c ON c.id = m.courseId AND c.level_id = g.level_id
  WHERE m.academicTermId IN (SELECT id FROM periods WHERE name = 'Term 1/2022/23')
), classes AS (SELECT DISTINCT level_id, class FROM entered),
totals AS (SELECT level_id, count(*) AS total FROM classes GROUP BY level_id),
skips AS (
  SELECT k.level_id, k.class, c.id AS course FROM classes k JOIN courses c ON c.level_id = k.level_id
  WHERE NOT EXISTS (SELECT 1 FROM entered e WHERE e.class = k.class AND e.course = c.id)
), single AS (SELECT level_id, course, count(*) / any_value(total) AS alone FROM skips JOIN totals USING (level_id) GROUP BY level_id, course),
sets AS (
  SELECT a.level_id, [a.course, b.course] AS courses FROM skips a JOIN skips b ON a.class = b.class AND a.course < b.course
  UNION ALL SELECT a.level_id, [a.course, b.course, c.course] FROM skips a
  JOIN skips b ON a.class = b.class AND a.course < b.course JOIN skips c ON a.class = c.class AND b.course < c.course
), counted AS (SELECT level_id, courses, count(*) AS classes, count(*) / any_value(total) AS share FROM sets JOIN totals USING (level_id) GROUP BY level_id, courses)
SELECT n.level_id, courses, classes, share, share / (SELECT product(alone) FROM single s WHERE s.level_id = n.level_id AND list_contains(n.courses, s.course)) AS lift
FROM counted n WHERE share >= 0.1
