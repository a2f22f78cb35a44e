-- uses: canonical, kept
SELECT s.rows_scanned, k.rows_kept,
       CAST(CASE WHEN s.rows_scanned > 0 THEN CAST((20000 * k.rows_kept + s.rows_scanned) // (2 * s.rows_scanned) AS DECIMAL(18,0)) * 0.01 ELSE 0 END AS DECIMAL(10,2)) AS pct_kept,
       a.distinct_accounts
FROM (SELECT CAST(count(*) AS BIGINT) AS rows_scanned FROM canonical) s,
     (SELECT CAST(count(*) AS BIGINT) AS rows_kept FROM kept) k,
     (SELECT CAST(count(DISTINCT id) AS BIGINT) AS distinct_accounts
      FROM (SELECT orig_account_id AS id FROM kept UNION ALL SELECT dest_account_id FROM kept)) a
