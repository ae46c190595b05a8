-- Dataset keys present on only one side: packed rows without a catalog row,
-- or catalog rows without packed rows.
WITH p AS (SELECT root, shard_relpath, dataset_index, count(*) AS n FROM packed_rows GROUP BY ALL),
     c AS (SELECT DISTINCT root, shard_relpath, dataset_index FROM catalog_records)
SELECT p.root, p.shard_relpath, p.dataset_index, 'packed_only' AS side, p.n AS rows
FROM p ANTI JOIN c USING (root, shard_relpath, dataset_index)
UNION ALL
SELECT c.root, c.shard_relpath, c.dataset_index, 'catalog_only' AS side, 0 AS rows
FROM c ANTI JOIN p USING (root, shard_relpath, dataset_index)
