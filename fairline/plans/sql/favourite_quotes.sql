-- uses: latest_snapshot_quotes, top_favourites
SELECT * FROM latest_snapshot_quotes WHERE team IN (SELECT team FROM top_favourites)
