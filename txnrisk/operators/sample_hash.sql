-- uses: hashed
SELECT source_row_id, hash_text, sample_hash FROM hashed
