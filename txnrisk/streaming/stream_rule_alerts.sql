-- uses: canonical
SELECT c.source_row_id, r.rule_id, c.step, c.type_name, c.amount, c.orig_account_id, c.is_fraud
FROM canonical c JOIN rule_catalog r
  ON (r.type_name IS NULL OR r.type_name = c.type_name)
 AND (r.min_amount IS NULL OR c.amount >= r.min_amount)
 AND (r.max_amount IS NULL OR c.amount < r.max_amount)
