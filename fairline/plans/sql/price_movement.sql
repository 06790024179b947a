-- uses: team_markets, top_favourites
SELECT * FROM team_markets WHERE team IN (SELECT team FROM top_favourites WHERE position <= 4)
