-- Distinct catalog rows: strict-JSON status, and the stored digest when not
-- blank, else the SHA-256 of the record text.
WITH rows_ AS (
  SELECT DISTINCT root, shard_relpath, dataset_index, record_json, record_sha256, written_at FROM catalog_records
)
SELECT root, shard_relpath, dataset_index,
       CASE WHEN record_json IS NULL OR NOT json_valid(record_json) THEN 'bad_json'
            WHEN json_type(record_json) <> 'OBJECT' THEN 'not_object' ELSE 'ok' END AS status,
       CASE WHEN record_json IS NULL THEN NULL
            WHEN record_sha256 IS NOT NULL AND length(trim(record_sha256)) > 0 THEN record_sha256
            ELSE sha256(record_json) END AS digest,
       CASE WHEN record_json IS NULL THEN NULL
            WHEN record_sha256 IS NOT NULL AND length(trim(record_sha256)) > 0 THEN 'stored'
            ELSE 'recomputed' END AS digest_source
FROM rows_
