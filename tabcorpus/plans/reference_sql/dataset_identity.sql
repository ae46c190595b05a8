-- Dataset id and identity key of every valid record: canonical from a 32-hex
-- run and id, else from its root digest, shard path and index.
WITH rows_ AS (
  SELECT DISTINCT root, shard_relpath, dataset_index, record_json, record_sha256, written_at FROM catalog_records
), ok AS (
  SELECT root, shard_relpath, dataset_index, record_json AS j, coalesce(json_type(record_json, '$.metadata') = 'OBJECT', false) AS mobj
  FROM rows_ WHERE record_json IS NOT NULL AND json_valid(record_json) AND json_type(record_json) = 'OBJECT'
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
      FROM ok))
)
SELECT root, shard_relpath, dataset_index, dataset_id, identity_key, rid AS source_root_id, canon AS canonical FROM ident
