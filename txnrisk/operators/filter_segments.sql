-- uses: segments
SELECT * FROM segments
