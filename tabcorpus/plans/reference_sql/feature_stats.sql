-- Per packed dataset and feature slot over both parts: finite and bad
-- element counts, and min, max, mean and population stddev of finite ones.
WITH el AS (
  SELECT root, shard_relpath, dataset_index, unnest(range(len(x))) AS slot, unnest(x) AS v
  FROM packed_rows WHERE x IS NOT NULL AND len(x) > 0
), flagged AS (
  SELECT *, v IS NOT NULL AND isfinite(v) AS fin FROM el
)
SELECT root, shard_relpath, dataset_index, slot::INTEGER AS slot,
       count(*) FILTER (WHERE fin)::BIGINT AS finite, count(*) FILTER (WHERE NOT fin)::BIGINT AS bad,
       min(v) FILTER (WHERE fin) AS "min", max(v) FILTER (WHERE fin) AS "max",
       avg(v::DOUBLE) FILTER (WHERE fin) AS mean, stddev_pop(v::DOUBLE) FILTER (WHERE fin) AS stddev
FROM flagged
GROUP BY root, shard_relpath, dataset_index, slot
