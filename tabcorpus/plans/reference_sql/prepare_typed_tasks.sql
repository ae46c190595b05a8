-- Every clean row of datasets with a schema, its cells read as declared.
CREATE OR REPLACE TEMP MACRO trimmed(t) AS regexp_replace(t, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g');
CREATE OR REPLACE TEMP MACRO plain(t) AS regexp_matches(trimmed(t), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$');
WITH distinct_rows AS (
  SELECT DISTINCT task_id, row_key, cells, target FROM source_rows
), widths AS (
  SELECT task_id, arg_max(w, n * 100000 + w) AS width
  FROM (SELECT task_id, len(cells) AS w, count(*) AS n FROM distinct_rows GROUP BY ALL) GROUP BY task_id
), kinds AS (
  SELECT coalesce(tid, task_id) AS task_id, bool_or(task_type = 'Supervised Regression') AS regression
  FROM task_listing GROUP BY 1
), ok AS (
  SELECT r.*, coalesce(k.regression, false) AS regression, row_number() OVER () AS id
  FROM distinct_rows r JOIN widths USING (task_id) LEFT JOIN kinds k USING (task_id)
  WHERE len(cells) = width AND trimmed(coalesce(target, '')) <> ''
), usable AS (
  SELECT * FROM ok WHERE task_id NOT IN (SELECT task_id FROM ok WHERE regression AND NOT plain(target))
), cells_ AS (
  SELECT id, task_id, unnest(range(len(cells))) AS position, unnest(cells) AS cell FROM usable
), typed AS (
  SELECT c.*, lower(trimmed(s.declared_type)) IN ('boolean', 'integer', 'real', 'date') IS TRUE AS declared,
         CASE lower(trimmed(s.declared_type))
           WHEN 'boolean' THEN CASE lower(trimmed(cell)) WHEN 'true' THEN 1.0 WHEN 'false' THEN 0.0 END::DOUBLE
           WHEN 'date' THEN CASE WHEN regexp_matches(trimmed(cell), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                 THEN (TRY_CAST(trimmed(cell) AS DATE) - DATE '1970-01-01')::DOUBLE * 86400e9 END
           ELSE CASE WHEN plain(cell) THEN trimmed(cell)::DOUBLE END END AS number
  FROM cells_ c LEFT JOIN source_columns s USING (task_id, position)
), columns_ AS (
  SELECT task_id, position, declared OR bool_and(cell IS NULL OR plain(cell)) AS numeric_
  FROM typed GROUP BY task_id, position, declared
  HAVING CASE WHEN declared THEN count(DISTINCT number) ELSE count(DISTINCT cell) END > 1
), coded AS (
  SELECT t.*, numeric_, dense_rank() OVER (PARTITION BY task_id, position, cell IS NULL ORDER BY cell) - 1 AS code
  FROM typed t JOIN columns_ USING (task_id, position)
), vectors AS (
  SELECT id, list(coalesce(CASE WHEN numeric_ THEN number WHEN cell IS NOT NULL THEN code END, 'NaN'::DOUBLE)::FLOAT
                  ORDER BY NOT numeric_, position) AS x
  FROM coded GROUP BY id
), labels AS (
  SELECT id, dense_rank() OVER (PARTITION BY task_id ORDER BY target) - 1 AS code FROM usable
)
SELECT u.task_id, u.row_key, coalesce(v.x, []) AS x,
       CASE WHEN u.regression THEN trimmed(u.target)::DOUBLE ELSE l.code::DOUBLE END AS y
FROM usable u JOIN labels l USING (id) LEFT JOIN vectors v USING (id)
