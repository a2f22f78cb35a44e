-- Bytes per warehouse table with share of a 500 MB cap, rounded half up to 2 places.
WITH t AS (
  SELECT CASE WHEN regexp_matches(file_path, '^warehouse/[^/]+/') THEN regexp_extract(file_path, '^warehouse/([^/]+)/', 1) ELSE '(root)' END AS table_name,
         sum(size_bytes) AS size_bytes
  FROM store_listing GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY size_bytes DESC, table_name) AS INT) AS position, table_name,
       CAST(size_bytes AS BIGINT) AS size_bytes,
       CAST(CAST((200 * size_bytes + 1048576) // (2 * 1048576) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS size_mb,
       CAST(CAST((20000 * size_bytes + 500 * 1048576) // (2 * 500 * 1048576) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS pct_of_cap,
       CAST(CAST((20000 * sum(size_bytes) OVER () + 500 * 1048576) // (2 * 500 * 1048576) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS total_pct_of_cap,
       CAST(CAST((20000 * sum(size_bytes) OVER () + 500 * 1048576) // (2 * 500 * 1048576) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) >= 90 AS near_cap
FROM t
