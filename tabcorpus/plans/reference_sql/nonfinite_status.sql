-- Per packed dataset over both parts: rows, whether any x element (or x
-- itself) is null, NaN or infinite, whether any y is null, and the status.
SELECT root, shard_relpath, dataset_index,
       count(*) AS rows,
       bool_or(x IS NULL OR list_bool_or(list_transform(x, lambda e: e IS NULL OR isnan(e) OR isinf(e)))) AS x_bad,
       bool_or(y IS NULL) AS y_bad,
       CASE WHEN bool_or(x IS NULL OR list_bool_or(list_transform(x, lambda e: e IS NULL OR isnan(e) OR isinf(e))))
                 OR bool_or(y IS NULL) THEN 'contains_nan_or_inf' ELSE 'clean' END AS status
FROM packed_rows
GROUP BY root, shard_relpath, dataset_index
