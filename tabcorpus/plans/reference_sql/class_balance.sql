-- Rows per packed dataset, part and label, and the label's share of the part.
SELECT root, shard_relpath, dataset_index, part, y, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY root, shard_relpath, dataset_index, part) AS share
FROM packed_rows
GROUP BY root, shard_relpath, dataset_index, part, y
