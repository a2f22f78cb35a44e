-- uses: hourly
SELECT * FROM hourly
