-- Per task over its clean rows: instances, width, rows with a null cell,
-- distinct target texts and the smallest class.
WITH rows_ AS (
  SELECT DISTINCT task_id, row_key, cells, target FROM raw_cells
), counted AS (
  SELECT task_id, len(cells) AS n_cells, count(*) AS n FROM rows_ GROUP BY task_id, len(cells)
), widths AS (
  SELECT task_id, arg_max(n_cells, n * 100000 + n_cells) AS width FROM counted GROUP BY task_id
), ok AS (
  SELECT r.*, w.width FROM rows_ r JOIN widths w USING (task_id)
  WHERE len(r.cells) = w.width AND r.target IS NOT NULL
    AND length(regexp_replace(r.target, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0
), per_class AS (
  SELECT task_id, target, count(*) AS n, count(*) FILTER (WHERE list_contains(list_transform(cells, lambda c: c IS NULL), true)) AS miss,
         max(width) AS width
  FROM ok GROUP BY task_id, target
)
SELECT task_id, sum(n)::BIGINT AS n_instances, max(width)::INTEGER AS n_features, sum(miss)::BIGINT AS n_missing_rows,
       100.0 * sum(miss) / sum(n) AS missing_pct, count(*)::BIGINT AS n_classes, min(n)::BIGINT AS minority_class_size,
       100.0 * min(n) / sum(n) AS minority_pct
FROM per_class GROUP BY task_id
