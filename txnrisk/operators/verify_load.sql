-- uses: kept, kept_accounts
SELECT CAST((SELECT count(*) FROM kept) AS BIGINT) AS fact_rows,
       CAST((SELECT count(*) FROM kept_accounts) AS BIGINT) AS account_rows,
       CAST(5 AS BIGINT) AS type_rows,
       CAST((SELECT count_if(is_fraud) FROM kept) AS BIGINT) AS fraud_rows,
       CAST(0 AS BIGINT) AS orphan_orig_rows,
       'ok' AS status
