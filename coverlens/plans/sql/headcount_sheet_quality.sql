-- headcount_sheet_quality: reference result in DuckDB SQL over the exports registered as views.
WITH sh AS (SELECT DISTINCT ON (book, sheet, row_num) * FROM sheet_rows WHERE book LIKE 'school\_headcount\_%.xlsx' ESCAPE '\' AND sheet = 'Teachers per school'),
hdr AS (SELECT book, sheet, list_transform(cells, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS h FROM sh WHERE row_num = 1),
body AS (SELECT sh.*, hdr.h FROM sh LEFT JOIN hdr USING (book, sheet) WHERE sh.row_num <> 1),
q AS (
  SELECT book, regexp_replace(cells[coalesce(nullif(list_position(h, 'school_code'), 0), 1)], '^\s+|\s+$', '', 'g') AS code, coalesce(regexp_matches(regexp_replace(cells[coalesce(nullif(list_position(h, 'school_code'), 0), 1)], '^\s+|\s+$', '', 'g'), '^[0-9]+$'), false) AS is_code,
         cells[coalesce(nullif(list_position(h, 'numberofstaff'), 0), 3)] IS NULL OR lower(regexp_replace(cells[coalesce(nullif(list_position(h, 'numberofstaff'), 0), 3)], '^\s+|\s+$', '', 'g')) IN ('', 'null', 'na', 'n/a', 'nan') AS is_blank,
         CASE WHEN cells[coalesce(nullif(list_position(h, 'numberofstaff'), 0), 3)] IS NULL OR lower(regexp_replace(cells[coalesce(nullif(list_position(h, 'numberofstaff'), 0), 3)], '^\s+|\s+$', '', 'g')) IN ('', 'null', 'na', 'n/a', 'nan') THEN NULL
       ELSE TRY_CAST(regexp_extract(replace(regexp_replace(cells[coalesce(nullif(list_position(h, 'numberofstaff'), 0), 3)], '^\s+|\s+$', '', 'g'), ',', ''), '^([0-9]+)(\.0)?$', 1) AS BIGINT) END AS v
  FROM body
)
SELECT book, count(*) AS rows, count(*) FILTER (WHERE NOT is_code) AS non_code,
  count(*) FILTER (WHERE is_code AND is_blank) AS blank,
  count(*) FILTER (WHERE is_code AND NOT is_blank AND v IS NULL) AS unreadable,
  count(*) FILTER (WHERE is_code AND v = 0) AS zero, count(*) FILTER (WHERE is_code AND v > 0) AS usable,
  (SELECT count(*) FROM (SELECT code FROM q q2 WHERE q2.book = q.book AND q2.is_code GROUP BY code HAVING count(*) >= 2)) AS duplicate_codes
FROM q GROUP BY book
