-- Status of each distinct id of the core_binary pool against its latest
-- listing row, screened without the instance floor; selected tasks ranked by id.
WITH ids AS (
  SELECT DISTINCT task_id FROM task_pool WHERE pool_name = 'core_binary'
), listed AS (
  SELECT *, coalesce(tid, task_id) AS tid_ FROM task_listing WHERE coalesce(tid, task_id) IS NOT NULL
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tid_ ORDER BY listed_at DESC, NumberOfInstances DESC NULLS LAST) AS r
    FROM listed) WHERE r = 1
), judged AS (
  SELECT tid_, task_type,
         coalesce(coalesce(did, data_id) IS NOT NULL
                  AND length(regexp_replace(name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0
                  AND isfinite(NumberOfInstances) AND isfinite(NumberOfFeatures)
                  AND isfinite(NumberOfInstancesWithMissingValues) AND isfinite(NumberOfClasses)
                  AND isfinite(MinorityClassSize), false) AS good,
         NumberOfFeatures AS nf, NumberOfClasses AS nc,
         CASE WHEN NumberOfInstances <= 0 THEN 0.0
              ELSE 100.0 * NumberOfInstancesWithMissingValues / NumberOfInstances END AS miss,
         CASE WHEN NumberOfInstances <= 0 THEN 0.0 ELSE 100.0 * MinorityClassSize / NumberOfInstances END AS minor
  FROM latest
), statused AS (
  SELECT i.task_id,
         CASE WHEN j.tid_ IS NULL THEN 'unknown'
              WHEN j.task_type <> 'Supervised Classification' THEN 'wrong_type'
              WHEN NOT j.good THEN 'missing_quality'
              WHEN nf > 10 OR miss > 0 OR nc < 2 OR nc > 2 OR minor < 2.5 THEN 'dropped'
              ELSE 'selected' END AS status,
         CASE WHEN nf > 10 THEN 'too_many_features' WHEN miss > 0 THEN 'too_much_missing'
              WHEN nc < 2 THEN 'too_few_classes' WHEN nc > 2 THEN 'too_many_classes'
              WHEN minor < 2.5 THEN 'minority_too_small' END AS code
  FROM ids i LEFT JOIN judged j ON j.tid_ = i.task_id
)
SELECT task_id, status, CASE WHEN status = 'dropped' THEN code END AS reason_code,
       CASE WHEN status = 'selected'
            THEN row_number() OVER (PARTITION BY status = 'selected' ORDER BY task_id) END::BIGINT AS task_order
FROM statused
