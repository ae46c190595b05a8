-- Exactly 200 rows per task from its clean rows (all rows of smaller tasks),
-- stratified by target for classification, in MD5 draw order with seed 0.
-- Infeasible stratifications give no rows.
WITH rows_ AS (
  SELECT DISTINCT task_id, row_key, cells, target FROM raw_cells
), counted AS (
  SELECT task_id, len(cells) AS n_cells, count(*) AS n FROM rows_ GROUP BY task_id, len(cells)
), widths AS (
  SELECT task_id, arg_max(n_cells, n * 100000 + n_cells) AS width FROM counted GROUP BY task_id
), ok AS (
  SELECT r.* FROM rows_ r JOIN widths w USING (task_id)
  WHERE len(r.cells) = w.width AND r.target IS NOT NULL
    AND length(regexp_replace(r.target, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0
), kinds AS (
  SELECT coalesce(tid, task_id) AS task_id, bool_or(task_type = 'Supervised Regression') AS reg
  FROM task_listing WHERE coalesce(tid, task_id) IS NOT NULL GROUP BY 1
), r AS (
  SELECT ok.*, coalesce(k.reg, false) AS reg, md5('sample:0:' || ok.task_id || ':' || ok.row_key) AS h,
         CASE WHEN coalesce(k.reg, false) THEN '' ELSE ok.target END AS stratum, to_json(ok.cells)::VARCHAR AS ct
  FROM ok LEFT JOIN kinds k USING (task_id)
), pc AS (
  SELECT task_id, reg, stratum, count(*) AS n_c FROM r GROUP BY task_id, reg, stratum
), pt AS (
  SELECT task_id, reg, sum(n_c) AS n, count(*) AS c, min(n_c) AS min_nc FROM pc GROUP BY task_id, reg
), plan AS (
  SELECT * FROM pt WHERE NOT (NOT reg AND n > 200 AND (min_nc = 1 OR 200 < c OR n - 200 < c))
), q AS (
  SELECT pc.task_id, pc.stratum, plan.n, pc.n_c,
         (200 * pc.n_c) // plan.n AS base, (200 * pc.n_c) % plan.n AS rem
  FROM pc JOIN plan USING (task_id)
), quotas AS (
  SELECT task_id, stratum,
         CASE WHEN n <= 200 THEN n_c
              ELSE base + CASE WHEN row_number() OVER (PARTITION BY task_id ORDER BY rem DESC, stratum)
                                    <= 200 - sum(base) OVER (PARTITION BY task_id) THEN 1 ELSE 0 END END AS quota
  FROM q
), drawn AS (
  SELECT r.*, row_number() OVER (PARTITION BY task_id, stratum ORDER BY h, row_key, ct) AS rn FROM r
), s AS (
  SELECT d.* FROM drawn d JOIN quotas USING (task_id, stratum) WHERE d.rn <= quotas.quota
)
SELECT task_id, (row_number() OVER (PARTITION BY task_id ORDER BY row_key, h, ct) - 1)::BIGINT AS row_index,
       row_key, target
FROM s
