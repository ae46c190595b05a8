-- Classification listing rows as typed candidates, or parse rejections with
-- null figures. White space is trimmed as Python's str.strip trims it.
WITH base AS (
  SELECT coalesce(tid, task_id) AS tid_, coalesce(did, data_id) AS did_,
         regexp_replace(name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS nm,
         regexp_replace(estimation_procedure, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ep,
         NumberOfInstances AS ni, NumberOfFeatures AS nf, NumberOfInstancesWithMissingValues AS nmiss,
         NumberOfClasses AS nc, MinorityClassSize AS mc
  FROM task_listing
  WHERE task_type = 'Supervised Classification'
), judged AS (
  SELECT *, coalesce(tid_ IS NOT NULL AND did_ IS NOT NULL AND length(nm) > 0
                     AND isfinite(ni) AND isfinite(nf) AND isfinite(nmiss) AND isfinite(nc) AND isfinite(mc),
                     false) AS good
  FROM base
)
SELECT coalesce(tid_, -1)::BIGINT AS task_id, did_::BIGINT AS dataset_id, nm AS name, ep AS estimation_procedure,
       CASE WHEN good THEN ni END AS n_instances,
       CASE WHEN good THEN nf END AS n_features,
       CASE WHEN good THEN nc END AS n_classes,
       CASE WHEN good THEN (CASE WHEN ni <= 0 THEN 0.0 ELSE 100.0 * nmiss / ni END) END AS missing_pct,
       CASE WHEN good THEN (CASE WHEN ni <= 0 THEN 0.0 ELSE 100.0 * mc / ni END) END AS minority_pct,
       CASE WHEN good THEN 'candidate' ELSE 'rejected' END AS status,
       CASE WHEN good THEN NULL ELSE 'parse' END AS reason
FROM judged
