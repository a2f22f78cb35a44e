-- uses: canonical
SELECT * EXCLUDE (file_id) FROM canonical
