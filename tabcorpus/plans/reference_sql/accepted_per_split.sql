-- Accepted records (status accepted or flag true, after curation) per task
-- kind and hash split.
WITH rows_ AS (
  SELECT DISTINCT root, shard_relpath, dataset_index, record_json, record_sha256, written_at FROM catalog_records
), ok AS (
  SELECT root, shard_relpath, dataset_index, record_json AS j, coalesce(json_type(record_json, '$.metadata') = 'OBJECT', false) AS mobj
  FROM rows_ WHERE record_json IS NOT NULL AND json_valid(record_json) AND json_type(record_json) = 'OBJECT'
), resolved AS (
  SELECT root, shard_relpath, dataset_index, j, mobj,
         CASE WHEN json_type(j, '$.n_train') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.n_train')::BIGINT ELSE -1 END AS n_train,
         CASE WHEN json_type(j, '$.n_test') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.n_test')::BIGINT ELSE -1 END AS n_test,
         coalesce(CASE WHEN json_type(j, '$.n_features') IS NOT NULL
                       THEN CASE WHEN json_type(j, '$.n_features') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.n_features')::BIGINT END
                       WHEN mobj AND json_type(j, '$.metadata.n_features') IN ('BIGINT', 'UBIGINT')
                       THEN json_extract(j, '$.metadata.n_features')::BIGINT END, -1) AS n_features,
         CASE WHEN json_type(j, '$.n_classes') IS NOT NULL
              THEN CASE WHEN json_type(j, '$.n_classes') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.n_classes')::BIGINT END
              WHEN mobj AND json_type(j, '$.metadata.n_classes') IN ('BIGINT', 'UBIGINT')
              THEN json_extract(j, '$.metadata.n_classes')::BIGINT END AS n_classes,
         CASE WHEN json_type(j, '$.task') = 'VARCHAR' AND json_extract_string(j, '$.task') IN ('classification', 'regression')
              THEN json_extract_string(j, '$.task')
              WHEN mobj AND json_type(j, '$.metadata.config.dataset.task') = 'VARCHAR'
                   AND json_extract_string(j, '$.metadata.config.dataset.task') IN ('classification', 'regression')
              THEN json_extract_string(j, '$.metadata.config.dataset.task')
              WHEN mobj THEN CASE WHEN coalesce(json_type(j, '$.metadata.n_classes'), 'NULL') <> 'NULL' THEN 'classification' ELSE 'regression' END
              ELSE CASE WHEN coalesce(json_type(j, '$.n_classes'), 'NULL') <> 'NULL' THEN 'classification' ELSE 'regression' END END AS task,
         CASE WHEN mobj AND json_type(j, '$.metadata.filter.mode') = 'VARCHAR'
                   AND length(regexp_replace(json_extract_string(j, '$.metadata.filter.mode'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0
              THEN json_extract_string(j, '$.metadata.filter.mode') END AS filter_mode,
         CASE WHEN mobj AND json_type(j, '$.metadata.filter.status') = 'VARCHAR'
                   AND length(regexp_replace(json_extract_string(j, '$.metadata.filter.status'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0
              THEN json_extract_string(j, '$.metadata.filter.status') END AS filter_status,
         CASE WHEN mobj AND json_type(j, '$.metadata.filter.accepted') = 'BOOLEAN'
              THEN json_extract(j, '$.metadata.filter.accepted')::BOOLEAN END AS filter_accepted,
         coalesce(json_type(j, '$.teacher_conditionals') = 'OBJECT'
                  AND json_type(j, '$.teacher_conditionals.available') = 'BOOLEAN'
                  AND json_extract(j, '$.teacher_conditionals.available')::BOOLEAN, false) AS teacher_available
  FROM ok
), curated AS (
  SELECT *, regexp_extract(root, '([^/]*)/*$', 1) = 'curated' AND filter_status IS NULL AND filter_accepted IS NULL AS mark
  FROM resolved
), effective AS (
  SELECT root, shard_relpath, dataset_index, j, task, n_train, n_test,
         CASE WHEN mark THEN 'curated' ELSE filter_mode END AS filter_mode,
         CASE WHEN mark THEN 'accepted' ELSE filter_status END AS filter_status,
         CASE WHEN mark THEN true ELSE filter_accepted END AS filter_accepted
  FROM curated
), ident AS (
  SELECT *, CASE WHEN canon THEN did ELSE 'root_' || rid || '/' || shard_relpath || '/dataset_' || printf('%06d', dataset_index) || '_' || loc END AS dataset_id,
         CASE WHEN canon THEN 'request_' || run || '/dataset_' || did
              ELSE 'root_' || rid || '/' || shard_relpath || '/dataset_' || printf('%06d', dataset_index) || '_' || loc END AS identity_key
  FROM (
    SELECT *, coalesce(regexp_matches(run, '^[0-9a-f]{32}$') AND regexp_matches(did, '^[0-9a-f]{32}$'), false) AS canon,
           substr(md5('{"dataset_index":' || dataset_index || ',"root_id":"' || rid || '","shard_relpath":"' || shard_relpath || '"}'), 1, 12) AS loc
    FROM (
      SELECT *, substr(sha1(root), 1, 12) AS rid,
             CASE WHEN json_type(j, '$.group_ids') = 'OBJECT'
                  THEN CASE WHEN json_type(j, '$.group_ids.request_run') = 'VARCHAR' THEN json_extract_string(j, '$.group_ids.request_run') END
                  ELSE CASE WHEN json_type(j, '$.metadata.split_groups.request_run') = 'VARCHAR'
                            THEN json_extract_string(j, '$.metadata.split_groups.request_run') END END AS run,
             CASE WHEN json_type(j, '$.group_ids') = 'OBJECT'
                  THEN CASE WHEN json_type(j, '$.dataset_id') = 'VARCHAR' THEN json_extract_string(j, '$.dataset_id') END
                  ELSE coalesce(CASE WHEN json_type(j, '$.dataset_id') = 'VARCHAR' THEN json_extract_string(j, '$.dataset_id') END,
                                CASE WHEN json_type(j, '$.metadata.dataset_id') = 'VARCHAR' THEN json_extract_string(j, '$.metadata.dataset_id') END) END AS did
      FROM effective))
), split_ AS (
  SELECT *, CASE WHEN bucket / 10000.0::DOUBLE < 0.9::DOUBLE THEN 'train'
                 WHEN bucket / 10000.0::DOUBLE < 0.9::DOUBLE + 0.05::DOUBLE THEN 'val' ELSE 'test' END AS split
  FROM (
    SELECT *, ((336 * ('0x' || substr(h, 1, 8))::BIGINT + 1616 * ('0x' || substr(h, 9, 8))::BIGINT
               + 7296 * ('0x' || substr(h, 17, 8))::BIGINT + ('0x' || substr(h, 25, 8))::BIGINT) % 10000)::INTEGER AS bucket
    FROM (SELECT *, md5(identity_key) AS h FROM ident))
)
SELECT task, split, count(*)::BIGINT AS datasets FROM split_
WHERE filter_status = 'accepted' OR filter_accepted
GROUP BY task, split
