-- Newest version folder with a _SUCCESS marker per table, and its data files.
WITH p AS (
  SELECT regexp_extract(file_path, '^warehouse/([^/]+)/v=([0-9]+)/(.*)$', 1) AS table_name,
         regexp_extract(file_path, '^warehouse/([^/]+)/v=([0-9]+)/(.*)$', 2) AS vdir,
         regexp_extract(file_path, '^warehouse/([^/]+)/v=([0-9]+)/(.*)$', 3) AS rest, size_bytes
  FROM store_listing WHERE regexp_matches(file_path, '^warehouse/([^/]+)/v=([0-9]+)/(.*)$')
), v AS (
  SELECT table_name, vdir, CAST(vdir AS HUGEINT) AS version,
         bool_or(rest = '_SUCCESS') AS complete,
         count_if(rest NOT LIKE '%/%' AND rest <> '' AND NOT starts_with(rest, '_') AND NOT starts_with(rest, '.')) AS data_files,
         sum(CASE WHEN rest NOT LIKE '%/%' AND rest <> '' AND NOT starts_with(rest, '_') AND NOT starts_with(rest, '.') THEN size_bytes ELSE 0 END) AS data_bytes
  FROM p GROUP BY table_name, vdir
), t AS (
  SELECT table_name, CAST(count(*) AS INT) AS versions, max(version) FILTER (WHERE complete) AS latest_version FROM v GROUP BY table_name
)
SELECT t.table_name, CAST(t.latest_version AS INT) AS latest_version, t.versions,
       CAST(coalesce((SELECT sum(data_files) FROM v WHERE v.table_name = t.table_name AND v.complete AND v.version = t.latest_version), 0) AS BIGINT) AS data_files,
       CAST(coalesce((SELECT sum(data_bytes) FROM v WHERE v.table_name = t.table_name AND v.complete AND v.version = t.latest_version), 0) AS BIGINT) AS data_bytes
FROM t
