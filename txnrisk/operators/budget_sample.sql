-- uses: hashed
SELECT * EXCLUDE (file_id, hash_text, sample_hash, place)
FROM (SELECT *, row_number() OVER (PARTITION BY is_fraud ORDER BY sample_hash, source_row_id) AS place FROM hashed)
WHERE is_fraud OR place <= 850000
