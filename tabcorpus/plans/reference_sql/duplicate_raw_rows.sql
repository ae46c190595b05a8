-- Per raw dataset: rows, distinct rows, repeated rows and row keys carried by
-- two or more distinct rows.
WITH d AS (SELECT task_id, row_key, cells, target, count(*) AS n FROM raw_cells GROUP BY ALL),
     k AS (SELECT task_id, row_key, sum(n) AS rows, count(*) AS distinct_rows FROM d GROUP BY ALL)
SELECT task_id, sum(rows)::BIGINT AS rows, sum(distinct_rows)::BIGINT AS distinct_rows,
       (sum(rows) - sum(distinct_rows))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE distinct_rows >= 2) AS reused_keys
FROM k GROUP BY task_id
