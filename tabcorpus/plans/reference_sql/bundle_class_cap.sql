-- The class ceiling of a discovery bundle: the largest class count among
-- candidates that pass the screen without a ceiling and survive de-duplication.
WITH base AS (
  SELECT coalesce(tid, task_id) AS tid_, coalesce(did, data_id) AS did_,
         regexp_replace(name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS nm,
         lower(regexp_replace(estimation_procedure, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS ep,
         NumberOfInstances AS ni, NumberOfFeatures AS nf, NumberOfInstancesWithMissingValues AS nmiss,
         NumberOfClasses AS nc, MinorityClassSize AS mc
  FROM task_listing
  WHERE task_type = 'Supervised Classification'
), passed AS (
  SELECT tid_ AS task_id, did_ AS dataset_id, nm, nc,
         coalesce(contains(ep, '10-fold') AND contains(replace(ep, ' ', ''), 'crossvalidation'), false) AS pref
  FROM base
  WHERE coalesce(tid_ IS NOT NULL AND did_ IS NOT NULL AND length(nm) > 0
                 AND isfinite(ni) AND isfinite(nf) AND isfinite(nmiss) AND isfinite(nc) AND isfinite(mc), false)
    AND ni >= 1 AND nf <= 10 AND (CASE WHEN ni <= 0 THEN 0.0 ELSE 100.0 * nmiss / ni END) <= 0
    AND nc >= 2 AND (CASE WHEN ni <= 0 THEN 0.0 ELSE 100.0 * mc / ni END) >= 2.5
), p1 AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY pref DESC, task_id) AS r FROM passed
), w1 AS (
  SELECT *, lower(regexp_replace(regexp_replace(nm, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS nkey
  FROM p1 WHERE r = 1
), p2 AS (
  SELECT *, row_number() OVER (PARTITION BY nkey ORDER BY pref DESC, task_id) AS r2 FROM w1
)
SELECT floor(max(nc))::BIGINT AS max_classes, count(*)::BIGINT AS eligible_count FROM p2 WHERE r2 = 1
