-- uses: velocity, canonical
SELECT r.request_id, r.lookup_id,
       CASE WHEN v.account_id IS NOT NULL THEN 'found' WHEN k.account_id IS NOT NULL THEN 'no_outbound' ELSE 'unknown' END AS status,
       v.account_type, v.total_transactions, v.fraud_transactions, v.distinct_counterparties, v.total_amount_sent,
       v.first_step, v.last_step
FROM (SELECT request_id,
             regexp_replace(account_id, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+$', '', 'g') AS lookup_id
      FROM lookup_request) r
LEFT JOIN velocity v ON v.account_id = r.lookup_id
LEFT JOIN (SELECT DISTINCT orig_account_id AS account_id FROM canonical UNION SELECT dest_account_id FROM canonical) k
       ON k.account_id = r.lookup_id
