-- uses: title_quotes, daily_title_prices
SELECT *, bookmaker_prob - market_prob AS divergence
FROM (
    SELECT snapshot_ts::DATE AS snapshot_date, competition, bookmaker, team_key,
        avg(fair_probability) AS bookmaker_prob
    FROM title_quotes
    GROUP BY ALL
)
JOIN daily_title_prices USING (snapshot_date, competition, team_key)
