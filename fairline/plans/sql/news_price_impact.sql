-- uses: team_articles, market_points
SELECT *,
    round(price_after - price_before + sign(price_after - price_before) * 1e-12, 4) + 0e0
        AS price_change
FROM (
    SELECT article_id, competition, team_key, published_at, event_label,
        arg_max(price, snapshot_ts) FILTER (snapshot_ts <= published_at) AS price_before,
        arg_max(price, snapshot_ts) FILTER (snapshot_ts > published_at) AS price_after
    FROM team_articles
    JOIN market_points USING (team_key)
    WHERE snapshot_ts BETWEEN published_at - INTERVAL 24 HOUR AND published_at + INTERVAL 24 HOUR
    GROUP BY ALL
)
WHERE price_before IS NOT NULL
