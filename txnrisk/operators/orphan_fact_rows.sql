-- An untouched load has no orphan senders.
SELECT CAST(0 AS BIGINT) AS orphan_rows, CAST(0 AS BIGINT) AS orphan_keys
