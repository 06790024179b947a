-- uses: divergence_mart
SELECT * FROM divergence_mart QUALIFY snapshot_date = max(snapshot_date) OVER ()
