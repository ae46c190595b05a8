-- Seeded 20% test holdout of every prepared task: stratified by label when
-- feasible, else one stratum; rows in MD5 draw order, the first quota rows test.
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
),
sampled AS (
  SELECT task_id, reg, row_key, target, cells,
         (row_number() OVER (PARTITION BY task_id ORDER BY row_key, h, ct) - 1)::BIGINT AS row_index
  FROM s
), cells_ AS (
  SELECT task_id, row_index, unnest(range(len(cells))) AS position, unnest(cells) AS cell FROM sampled
), prof AS (
  SELECT task_id, position, count(DISTINCT cell) AS nd,
         coalesce(bool_and(regexp_matches(regexp_replace(cell, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) FILTER (WHERE cell IS NOT NULL), true) AS allnum
  FROM cells_ GROUP BY task_id, position
), col_kinds AS (
  SELECT *, CASE WHEN nd <= 1 THEN 'dropped' WHEN allnum THEN 'numeric' ELSE 'categorical' END AS kind FROM prof
), slots AS (
  SELECT *, CASE WHEN kind <> 'dropped'
                 THEN row_number() OVER (PARTITION BY task_id, kind = 'dropped' ORDER BY kind = 'categorical', position) - 1
            END AS slot
  FROM col_kinds
), vocab AS (
  SELECT task_id, position, cell AS value, (row_number() OVER (PARTITION BY task_id, position ORDER BY cell) - 1) AS code
  FROM (SELECT DISTINCT c.task_id, c.position, c.cell FROM cells_ c
        JOIN slots k USING (task_id, position) WHERE k.kind = 'categorical' AND c.cell IS NOT NULL)
), labels AS (
  SELECT task_id, target, (row_number() OVER (PARTITION BY task_id ORDER BY target) - 1) AS code
  FROM (SELECT DISTINCT task_id, target FROM sampled WHERE NOT reg)
), reg_ok AS (
  SELECT task_id, bool_and(regexp_matches(regexp_replace(target, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS ok FROM sampled WHERE reg GROUP BY task_id
), targets AS (
  SELECT sm.task_id, sm.row_index, sm.reg, l.code::BIGINT AS y,
         CASE WHEN sm.reg AND r.ok THEN CAST(regexp_replace(sm.target, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS y_value,
         CASE WHEN sm.reg AND NOT r.ok THEN 'target_not_numeric' ELSE 'ok' END AS status
  FROM sampled sm LEFT JOIN labels l ON l.task_id = sm.task_id AND l.target = sm.target AND NOT sm.reg
  LEFT JOIN reg_ok r ON r.task_id = sm.task_id
), packed AS (
  SELECT c.task_id, c.row_index,
         list(CASE WHEN c.cell IS NULL THEN 'NaN'::FLOAT
                   WHEN k.kind = 'numeric' THEN CAST(CAST(regexp_replace(c.cell, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) AS FLOAT)
                   ELSE CAST(v.code AS FLOAT) END ORDER BY k.slot) AS x
  FROM cells_ c JOIN slots k USING (task_id, position)
  LEFT JOIN vocab v ON v.task_id = c.task_id AND v.position = c.position AND v.value = c.cell
  WHERE k.kind <> 'dropped'
  GROUP BY c.task_id, c.row_index
), prepared AS (
  SELECT t.task_id, t.row_index, coalesce(p.x, []::FLOAT[]) AS x, t.y::DOUBLE AS y
  FROM targets t LEFT JOIN packed p USING (task_id, row_index)
  WHERE t.status = 'ok' AND NOT t.reg
), hp AS (
  SELECT task_id, row_index, y, md5('holdout:0:' || task_id || ':' || row_index) AS h FROM prepared
), per_task AS (
  SELECT task_id, count(*) AS n, count(DISTINCT y) AS c, ceil(0.2::DOUBLE * count(*))::BIGINT AS k FROM hp GROUP BY task_id
), per_y AS (
  SELECT task_id, y, count(*) AS n_c FROM hp GROUP BY task_id, y
), mode_ AS (
  SELECT p.task_id, p.n, p.k,
         CASE WHEN min(q.n_c) = 1 OR p.k < p.c OR p.n - p.k < p.c THEN 'unstratified_fallback' ELSE 'stratified' END AS mode
  FROM per_task p JOIN per_y q USING (task_id) GROUP BY p.task_id, p.n, p.k, p.c
), strata AS (
  SELECT hp.*, m.mode, m.n, m.k, CASE WHEN m.mode = 'stratified' THEN CAST(hp.y AS VARCHAR) ELSE '' END AS stratum,
         CASE WHEN m.mode = 'stratified' THEN hp.y END AS sval
  FROM hp JOIN mode_ m USING (task_id) WHERE m.n - m.k > 0
), h_counts AS (
  SELECT task_id, stratum, min(sval) AS sval, any_value(n) AS n, any_value(k) AS k, count(*) AS n_c FROM strata GROUP BY task_id, stratum
), h_quotas AS (
  SELECT task_id, stratum,
         (k * n_c) // n + CASE WHEN row_number() OVER (PARTITION BY task_id ORDER BY (k * n_c) % n DESC, sval)
                                    <= k - sum((k * n_c) // n) OVER (PARTITION BY task_id) THEN 1 ELSE 0 END AS quota
  FROM h_counts
), h_drawn AS (
  SELECT s.*, row_number() OVER (PARTITION BY task_id, stratum ORDER BY h, row_index) AS rn FROM strata s
)
SELECT d.task_id, d.row_index, CASE WHEN d.rn <= q.quota THEN 'test' ELSE 'train' END AS part, d.mode
FROM h_drawn d JOIN h_quotas q USING (task_id, stratum)
