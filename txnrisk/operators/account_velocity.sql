-- uses: velocity, all_accounts
SELECT a.account_key, v.account_id, a.account_type, v.* EXCLUDE (account_id, account_type)
FROM velocity v JOIN all_accounts a USING (account_id)
