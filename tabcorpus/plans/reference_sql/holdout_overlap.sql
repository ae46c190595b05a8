-- Test rows whose features, or features and label, also stand in a training row of
-- the same dataset.  A null element counts as NaN, and -0.0 as 0.0.
WITH p AS (SELECT root, shard_relpath, dataset_index, part, y,
                  [coalesce(e, 'nan'::DOUBLE) + 0.0::DOUBLE for e in x] AS x
           FROM packed_rows),
     known AS (SELECT DISTINCT root, shard_relpath, dataset_index, x, true AS seen
               FROM p WHERE part = 'train' AND x IS NOT NULL),
     labelled AS (SELECT DISTINCT root, shard_relpath, dataset_index, x, y, true AS same
                  FROM p WHERE part = 'train' AND x IS NOT NULL AND y IS NOT NULL)
SELECT root, shard_relpath, dataset_index, count(*) AS test_rows, count(seen) AS seen,
       count(same) AS seen_same_label, count(seen) / count(*) AS seen_share
FROM (SELECT * FROM p WHERE part = 'test') t
LEFT JOIN known USING (root, shard_relpath, dataset_index, x)
LEFT JOIN labelled USING (root, shard_relpath, dataset_index, x, y)
GROUP BY root, shard_relpath, dataset_index
