-- copied_score_sheets: reference result in DuckDB SQL over the exports registered as views.
WITH pairs AS (
  SELECT a.id AS sheet_a, b.id AS sheet_b, a.course_id, a.term_id, greatest(len(a.scores), len(b.scores)) AS longest,
         len(list_filter(list_zip(a.scores, b.scores), lambda p: p[1] = p[2])) AS agreeing
  FROM score_sheets a JOIN score_sheets b ON a.course_id = b.course_id AND a.term_id = b.term_id AND a.id < b.id AND a.class_group_id <> b.class_group_id
  WHERE len(a.scores) >= 10 AND len(b.scores) >= 10
)
SELECT sheet_a, sheet_b, course_id, term_id, agreeing, agreeing / longest AS similarity FROM pairs WHERE agreeing / longest >= 0.7
