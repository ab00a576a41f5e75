-- inspector_contacts_ingest: reference result in DuckDB SQL over the exports registered as views.
WITH c_sh AS (SELECT DISTINCT ON (book, sheet, row_num) * FROM sheet_rows WHERE book = 'inspector_contacts.xlsx' AND sheet = 'Sheet1'),
c_hdr AS (SELECT book, sheet, list_transform(cells, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS h FROM c_sh WHERE row_num = 1),
c_body AS (SELECT c_sh.*, c_hdr.h FROM c_sh LEFT JOIN c_hdr USING (book, sheet) WHERE c_sh.row_num <> 1),
ci AS (
  SELECT row_num, regexp_replace(cells[coalesce(nullif(list_position(h, 'district'), 0), 1)], '^\s+|\s+$', '', 'g') AS district, regexp_replace(cells[coalesce(nullif(list_position(h, 'email adrress'), 0), 2)], '^\s+|\s+$', '', 'g') AS email,
         lower(regexp_replace(cells[coalesce(nullif(list_position(h, 'district'), 0), 1)], '^\s+|\s+$', '', 'g')) AS district_key
  FROM c_body WHERE coalesce(regexp_replace(cells[coalesce(nullif(list_position(h, 'district'), 0), 1)], '^\s+|\s+$', '', 'g'), '') <> '' AND coalesce(regexp_replace(cells[coalesce(nullif(list_position(h, 'email adrress'), 0), 2)], '^\s+|\s+$', '', 'g'), '') <> ''
)
SELECT * FROM ci
