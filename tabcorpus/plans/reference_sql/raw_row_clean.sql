-- Distinct raw rows with their task's modal width (ties to the larger) and a
-- status: ragged before no_target before ok.
WITH rows_ AS (
  SELECT DISTINCT task_id, row_key, cells, target FROM raw_cells
), counted AS (
  SELECT task_id, len(cells) AS n_cells, count(*) AS n FROM rows_ GROUP BY task_id, len(cells)
), widths AS (
  SELECT task_id, arg_max(n_cells, n * 100000 + n_cells) AS width FROM counted GROUP BY task_id
)
SELECT r.task_id, r.row_key, len(r.cells)::INTEGER AS n_cells, w.width::INTEGER AS width,
       CASE WHEN len(r.cells) <> w.width THEN 'ragged'
            WHEN r.target IS NULL OR length(regexp_replace(r.target, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0 THEN 'no_target'
            ELSE 'ok' END AS status
FROM rows_ r JOIN widths w USING (task_id)
