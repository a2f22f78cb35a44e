-- uses: velocity
SELECT * FROM velocity
