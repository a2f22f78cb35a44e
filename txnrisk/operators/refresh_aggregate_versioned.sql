-- uses: velocity
SELECT 'agg_velocity' AS table_name,
       CAST((SELECT max(CAST(regexp_extract(file_path, '^warehouse/agg_velocity/v=([0-9]+)/', 1) AS INT)) + 1
             FROM store_listing WHERE regexp_matches(file_path, '^warehouse/agg_velocity/v=[0-9]+/')) AS INT) AS new_version,
       CAST((SELECT count(*) FROM velocity) AS BIGINT) AS rows_written,
       true AS complete
