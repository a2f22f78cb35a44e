-- uses: kept
SELECT source_row_id, CAST(row_number() OVER (ORDER BY source_row_id) AS BIGINT) AS transaction_key FROM kept
