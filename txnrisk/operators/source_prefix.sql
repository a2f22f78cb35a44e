-- Without a limit: every raw row.
SELECT * FROM txn_raw
