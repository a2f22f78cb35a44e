-- uses: canonical
SELECT *, CAST(('0x' || substr(md5(hash_text), 1, 8)) AS BIGINT) AS sample_hash
FROM (SELECT *, orig_account_id || '|' || dest_account_id || '|' || CAST(step AS VARCHAR) || '|'
                || regexp_replace(CAST(amount AS VARCHAR), '0$', '') AS hash_text
      FROM canonical)
