-- uses: canonical
WITH RECURSIVE e AS (
  SELECT DISTINCT orig_account_id AS src, dest_account_id AS dst FROM canonical WHERE orig_account_id <> dest_account_id
), seeds AS (
  SELECT DISTINCT orig_account_id AS seed FROM canonical WHERE is_fraud
), walk(node, seed, d) AS (
  SELECT seed, seed, 0 FROM seeds
  UNION
  SELECT e.dst, w.seed, w.d + 1 FROM walk w JOIN e ON e.src = w.node WHERE w.d < 2
), best AS (
  SELECT node, seed, min(d) AS d FROM walk GROUP BY node, seed
), nearest AS (
  SELECT node, min(d) AS hops FROM best GROUP BY node
)
SELECT n.node AS account_id, CAST(n.hops AS INT) AS hops, CAST(count(*) AS BIGINT) AS nearest_seeds
FROM nearest n JOIN best b ON b.node = n.node AND b.d = n.hops
GROUP BY n.node, n.hops
