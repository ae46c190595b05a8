-- Teachers' accuracy, expected accuracy and log loss on the test labels they were stored for.
WITH records AS (
  SELECT root, shard_relpath, dataset_index, record_json AS j, written_at FROM catalog_records
  WHERE json_valid(record_json) AND json_type(record_json) = 'OBJECT' AND NOT contains(record_json, ':NaN')
), datasets AS (
  SELECT root, shard_relpath, dataset_index,
         bool_or(json_type(j, '$.teacher_conditionals') = 'OBJECT' AND json_type(j, '$.teacher_conditionals.available') = 'BOOLEAN'
                 AND json_extract_string(j, '$.teacher_conditionals.available') = 'true') AS offered,
         arg_max(CASE WHEN json_type(j, '$.n_classes') IS NOT NULL THEN
                        CASE WHEN json_type(j, '$.n_classes') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.n_classes')::BIGINT END
                      WHEN json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.metadata.n_classes') IN ('BIGINT', 'UBIGINT')
                      THEN json_extract(j, '$.metadata.n_classes')::BIGINT END, (written_at, j)) AS n_classes,
         arg_max(json_extract(j, '$.n_classes') IS NULL AND json_extract(j, '$.metadata.n_classes') IS NULL, (written_at, j)) AS none
  FROM records GROUP BY ALL
), tests AS (
  SELECT root, shard_relpath, dataset_index, row_index, count(*) AS tests, max(y) AS y
  FROM packed_rows WHERE part = 'test' GROUP BY ALL
), teacher AS (
  SELECT *, class_probs::DOUBLE[] AS p, count(*) OVER (PARTITION BY root, shard_relpath, dataset_index, row_index) AS times
  FROM teacher_probs
), judged AS (
  SELECT t.*, y, coalesce(times = 1 AND tests = 1 AND len(p) = n_classes AND NOT none AND y BETWEEN 0 AND len(p) - 1
           AND len(list_filter(p, lambda e: e IS NULL OR isnan(e) OR isinf(e))) = 0 AND abs(list_sum(p) - 1) <= 1e-4, false) AS scored
  FROM teacher t JOIN datasets USING (root, shard_relpath, dataset_index)
  LEFT JOIN tests USING (root, shard_relpath, dataset_index, row_index)
  WHERE offered
)
SELECT root, shard_relpath, dataset_index, count(*) AS teacher_rows, count(*) FILTER (WHERE scored) AS scored,
       avg((list_position(p, list_max(p)) = y + 1)::INTEGER) FILTER (WHERE scored) AS accuracy,
       avg(list_max(p)) FILTER (WHERE scored) AS expected_accuracy,
       avg(CASE WHEN p[y + 1] > 0 THEN -ln(p[y + 1]) ELSE 'inf'::DOUBLE END) FILTER (WHERE scored) AS log_loss
FROM judged GROUP BY ALL
