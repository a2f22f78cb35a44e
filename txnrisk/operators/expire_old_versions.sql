-- Which version folders can be deleted, keeping one complete version and 12 hours of grace.
WITH f AS (
  SELECT regexp_extract(file_path, '^(warehouse/[^/]+/v=[0-9]+/)', 1) AS folder,
         any_value(regexp_extract(file_path, '^warehouse/([^/]+)/', 1)) AS table_name,
         CAST(any_value(regexp_extract(file_path, '/v=([0-9]+)/', 1)) AS INT) AS version,
         count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS size_bytes, max(modified_at) AS modified_at,
         bool_or(regexp_matches(file_path, '^warehouse/[^/]+/v=[0-9]+/_SUCCESS$')) AS complete
  FROM store_listing WHERE regexp_matches(file_path, '^warehouse/[^/]+/v=[0-9]+/') GROUP BY 1
), s AS (
  SELECT *, CASE WHEN complete AND version = max(version) FILTER (WHERE complete) OVER (PARTITION BY table_name) THEN 'current'
                 WHEN complete THEN 'expired'
                 WHEN modified_at <= (SELECT max(modified_at) FROM store_listing) - INTERVAL 12 HOUR THEN 'abandoned'
                 ELSE 'writing' END AS state
  FROM f
)
SELECT folder, table_name, version, files, size_bytes, state, state IN ('expired', 'abandoned') AS can_delete FROM s
