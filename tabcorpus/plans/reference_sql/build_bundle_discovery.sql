-- Tasks of the discovery bundle: accepted tasks with their prepared shapes,
-- ranked by task id; no rows unless at least one is accepted and names are unique.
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
), summary AS (
  SELECT task_id, count(*) AS n_rows, count(DISTINCT y) AS n_classes FROM prepared GROUP BY task_id
), per_class AS (
  SELECT task_id, target, count(*) AS n,
         count(*) FILTER (WHERE list_contains(list_transform(cells, lambda c: c IS NULL), true)) AS miss,
         max(len(cells)) AS width
  FROM ok GROUP BY task_id, target
), quality AS (
  SELECT task_id, max(width) AS n_features, 100.0 * sum(miss) / sum(n) AS missing_pct, count(*) AS n_classes,
         100.0 * min(n) / sum(n) AS minority_pct
  FROM per_class GROUP BY task_id
), tasks AS (
  SELECT DISTINCT task_id FROM raw_cells
), ruled AS (
  SELECT t.task_id,
         CASE WHEN s.n_rows IS NULL OR s.n_rows <> 200 THEN 'row_count'
              WHEN q.n_features > 10 THEN 'too_many_features'
              WHEN q.missing_pct > 0 THEN 'too_much_missing'
              WHEN s.n_classes < 2 THEN 'too_few_classes'
              WHEN q.n_classes > 2 THEN 'too_many_classes'
              WHEN q.minority_pct < 2.5 THEN 'minority_too_small' END AS reason_code
  FROM tasks t LEFT JOIN summary s USING (task_id) LEFT JOIN quality q USING (task_id)
),
base AS (
  SELECT coalesce(tid, task_id) AS tid_, coalesce(did, data_id) AS did_,
         regexp_replace(name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS nm,
         lower(regexp_replace(estimation_procedure, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS ep,
         NumberOfInstances AS ni, NumberOfFeatures AS nf, NumberOfInstancesWithMissingValues AS nmiss,
         NumberOfClasses AS nc, MinorityClassSize AS mc
  FROM task_listing
  WHERE task_type = 'Supervised Classification'
), passed AS (
  SELECT tid_ AS task_id, did_ AS dataset_id, nm, ep,
         coalesce(contains(ep, '10-fold') AND contains(replace(ep, ' ', ''), 'crossvalidation'), false) AS pref
  FROM base
  WHERE coalesce(tid_ IS NOT NULL AND did_ IS NOT NULL AND length(nm) > 0
                 AND isfinite(ni) AND isfinite(nf) AND isfinite(nmiss) AND isfinite(nc) AND isfinite(mc), false)
    AND ni >= 1 AND nf <= 10 AND (CASE WHEN ni <= 0 THEN 0.0 ELSE 100.0 * nmiss / ni END) <= 0
    AND nc >= 2 AND nc <= 2 AND (CASE WHEN ni <= 0 THEN 0.0 ELSE 100.0 * mc / ni END) >= 2.5
), p1 AS (
  SELECT *, first_value(task_id) OVER w AS winner, row_number() OVER w AS r
  FROM passed WINDOW w AS (PARTITION BY dataset_id ORDER BY pref DESC, task_id)
), w1 AS (
  SELECT *, lower(regexp_replace(regexp_replace(nm, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS nkey
  FROM p1 WHERE r = 1
), p2 AS (
  SELECT *, first_value(task_id) OVER w AS winner2, row_number() OVER w AS r2
  FROM w1 WINDOW w AS (PARTITION BY nkey ORDER BY pref DESC, task_id)
), judged_all AS (
  SELECT coalesce(tid_, -1) AS task_id,
         coalesce(tid_ IS NOT NULL AND did_ IS NOT NULL AND length(nm) > 0
                  AND isfinite(ni) AND isfinite(nf) AND isfinite(nmiss) AND isfinite(nc) AND isfinite(mc), false) AS good,
         ni, nf, nc,
         CASE WHEN ni <= 0 THEN 0.0 ELSE 100.0 * nmiss / ni END AS miss,
         CASE WHEN ni <= 0 THEN 0.0 ELSE 100.0 * mc / ni END AS minor
  FROM base
), decided AS (
  SELECT 'rejected_parse' AS status, task_id, 'parse' AS reason FROM judged_all WHERE NOT good
  UNION ALL
  SELECT 'rejected_threshold', task_id,
         CASE WHEN ni < 1 THEN 'too_few_instances' WHEN nf > 10 THEN 'too_many_features'
              WHEN miss > 0 THEN 'too_much_missing' WHEN nc < 2 THEN 'too_few_classes'
              WHEN nc > 2 THEN 'too_many_classes' WHEN minor < 2.5 THEN 'minority_too_small' END
  FROM judged_all WHERE good AND (ni < 1 OR nf > 10 OR miss > 0 OR nc < 2 OR nc > 2 OR minor < 2.5)
  UNION ALL
  SELECT 'rejected_duplicate', task_id, 'winner:' || winner FROM p1 WHERE r > 1 AND task_id <> winner
  UNION ALL
  SELECT 'rejected_duplicate', task_id, 'winner:' || winner2 FROM p2 WHERE r2 > 1 AND task_id <> winner2
  UNION ALL
  SELECT CASE WHEN v.task_id IS NOT NULL AND v.reason_code IS NULL THEN 'accepted' ELSE 'rejected_preparation' END,
         w.task_id,
         CASE WHEN v.task_id IS NOT NULL AND v.reason_code IS NULL THEN NULL ELSE coalesce(v.reason_code, 'row_count') END
  FROM p2 w LEFT JOIN ruled v ON v.task_id = w.task_id WHERE w.r2 = 1
), accepted AS (
  SELECT d.task_id, w.nm AS dataset_name FROM decided d JOIN p2 w ON w.task_id = d.task_id AND w.r2 = 1
  WHERE d.status = 'accepted'
), shapes AS (
  SELECT task_id, count(*)::BIGINT AS n_rows, max(len(x))::BIGINT AS n_features, count(DISTINCT y)::BIGINT AS n_classes
  FROM prepared GROUP BY task_id
), guarded AS (
  SELECT a.*, s.n_rows, s.n_features, s.n_classes FROM accepted a JOIN shapes s USING (task_id)
  WHERE (SELECT count(*) FROM accepted) >= 1
    AND (SELECT count(*) FROM accepted) = (SELECT count(DISTINCT dataset_name) FROM accepted)
)
SELECT (row_number() OVER (ORDER BY task_id))::BIGINT AS task_order, task_id, dataset_name, n_rows, n_features, n_classes
FROM guarded
