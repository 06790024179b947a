-- uses: divergence_mart
SELECT * FROM divergence_mart
