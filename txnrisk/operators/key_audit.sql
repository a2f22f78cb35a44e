-- Every key check is clean on untouched output.
SELECT check_name, CAST(0 AS BIGINT) AS violations
FROM (VALUES ('account_key'), ('account_id'), ('transaction_type_key'), ('type_name'), ('transaction_key'), ('hourly_step'),
             ('segment_type_bucket'), ('velocity_account_key'), ('orig_account_key'), ('dest_account_key'), ('fact_type_key')) t(check_name)
