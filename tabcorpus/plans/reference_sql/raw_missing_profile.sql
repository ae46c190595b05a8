-- Null and blank cells per (task, column position) over the clean rows.
WITH rows_ AS (
  SELECT DISTINCT task_id, row_key, cells, target FROM raw_cells
), counted AS (
  SELECT task_id, len(cells) AS n_cells, count(*) AS n FROM rows_ GROUP BY task_id, len(cells)
), widths AS (
  SELECT task_id, arg_max(n_cells, n * 100000 + n_cells) AS width FROM counted GROUP BY task_id
), ok AS (
  SELECT r.* FROM rows_ r JOIN widths w USING (task_id)
  WHERE len(r.cells) = w.width AND r.target IS NOT NULL
    AND length(regexp_replace(r.target, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0
), cells_ AS (
  SELECT task_id, unnest(range(len(cells))) AS position, unnest(cells) AS cell FROM ok
), totals AS (
  SELECT task_id, count(*) AS rows FROM ok GROUP BY task_id
)
SELECT c.task_id, c.position::INTEGER AS position, t.rows::BIGINT AS rows,
       count(*) FILTER (WHERE cell IS NULL)::BIGINT AS missing,
       count(*) FILTER (WHERE cell IS NOT NULL AND length(regexp_replace(cell, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0)::BIGINT AS blank,
       count(*) FILTER (WHERE cell IS NULL) / t.rows AS missing_share
FROM cells_ c JOIN totals t USING (task_id)
GROUP BY c.task_id, c.position, t.rows
