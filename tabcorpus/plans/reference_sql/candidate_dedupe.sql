-- Passed classification candidates de-duplicated by dataset id, then the
-- survivors by normalized name; a preferred (ten-fold cross-validation) task
-- wins, then the lowest task id. Repeats of a winner's task id drop out.
WITH base AS (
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
)
SELECT task_id, dataset_id, false AS kept, 'dataset_id' AS stage, winner AS winner_task_id
FROM p1 WHERE r > 1 AND task_id <> winner
UNION ALL
SELECT task_id, dataset_id, false, 'name', winner2 FROM p2 WHERE r2 > 1 AND task_id <> winner2
UNION ALL
SELECT task_id, dataset_id, true, NULL, task_id FROM p2 WHERE r2 = 1
