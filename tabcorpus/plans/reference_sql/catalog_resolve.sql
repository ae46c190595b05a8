-- Task kind, counts, filter fields and teacher flag of every valid catalog
-- record, with the metadata fallbacks (an explicit top-level null stays).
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
)
SELECT root, shard_relpath, dataset_index, task, n_train, n_test, n_features, n_classes, filter_mode, filter_status,
       filter_accepted, teacher_available
FROM resolved
