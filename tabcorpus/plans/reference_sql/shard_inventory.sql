-- Every shard found in catalogs or packed rows and what it holds.
WITH c AS (SELECT DISTINCT root, shard_relpath FROM catalog_records),
     p AS (SELECT root, shard_relpath, bool_or(part = 'train') AS has_train, bool_or(part = 'test') AS has_test
           FROM packed_rows GROUP BY ALL),
     s AS (SELECT coalesce(c.root, p.root) AS root, coalesce(c.shard_relpath, p.shard_relpath) AS shard_relpath,
                  c.root IS NOT NULL AS has_catalog, coalesce(p.has_train, false) AS has_train,
                  coalesce(p.has_test, false) AS has_test
           FROM c FULL OUTER JOIN p USING (root, shard_relpath))
SELECT root, shard_relpath,
       CASE WHEN regexp_matches(regexp_extract(shard_relpath, '([^/]*)/*$', 1), '^shard_[0-9]+$')
            THEN CAST(regexp_extract(regexp_extract(shard_relpath, '([^/]*)/*$', 1), '^shard_([0-9]+)', 1) AS BIGINT)
            ELSE -1 END AS shard_id,
       has_catalog, has_train, has_test,
       CASE WHEN NOT has_catalog THEN 'missing_catalog'
            WHEN NOT has_train OR NOT has_test THEN 'missing_split' ELSE 'ok' END AS status
FROM s
