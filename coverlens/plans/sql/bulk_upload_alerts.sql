-- bulk_upload_alerts: reference result in DuckDB SQL over the exports registered as views.
WITH entered AS (SELECT id, arg_min(struct_pack(o := operator, t := created_at), (updated_at, delivery)) AS v FROM mark_changes GROUP BY id),
marked AS (
  SELECT v.o AS operator, v.t AS t, CASE WHEN v.t - lag(v.t) OVER (PARTITION BY v.o ORDER BY v.t) <= INTERVAL 60 SECOND THEN 0 ELSE 1 END AS new_run
  FROM entered WHERE v.o IS NOT NULL
), runs AS (SELECT operator, t, sum(new_run) OVER (PARTITION BY operator ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT operator, min(t) AS started_at, list(t ORDER BY t)[20] AS alerted_at, count(*) AS size FROM runs GROUP BY operator, run HAVING count(*) >= 20
