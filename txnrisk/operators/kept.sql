-- uses: hashed
SELECT * FROM hashed WHERE is_fraud OR sample_hash / 4294967295.0 < 850000 / 6354407.0
