-- Final keyed catalog of the stream: per dataset key, the valid (JSON object)
-- row with the latest written_at, ties by greatest record_json.
WITH rows_ AS (
  SELECT DISTINCT root, shard_relpath, dataset_index, record_json, record_sha256, written_at FROM catalog_records
), ok AS (
  SELECT *, CASE WHEN record_sha256 IS NOT NULL AND length(trim(record_sha256)) > 0 THEN record_sha256
                 ELSE sha256(record_json) END AS digest
  FROM rows_ WHERE record_json IS NOT NULL AND json_valid(record_json) AND json_type(record_json) = 'OBJECT'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY root, shard_relpath, dataset_index
                               ORDER BY written_at DESC, record_json DESC, digest DESC) AS r
  FROM ok
)
SELECT root, shard_relpath, dataset_index, record_json, digest, written_at FROM ranked WHERE r = 1
