-- Distinct catalog rows with the verdict on their stored SHA-256.
SELECT root, shard_relpath, dataset_index,
       CASE WHEN record_sha256 IS NULL OR trim(record_sha256) = '' THEN 'absent'
            WHEN lower(record_sha256) = sha256(record_json) THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM (SELECT DISTINCT root, shard_relpath, dataset_index, record_json, record_sha256, written_at FROM catalog_records)
