-- uses: team_articles, bookmaker_points, market_points
WITH nearby AS (
    SELECT *, arg_max(price, snapshot_ts) FILTER (snapshot_ts <= published_at)
        OVER (PARTITION BY article_id, competition, source) AS baseline
    FROM team_articles
    JOIN (
        SELECT 'bookmaker' AS source, * FROM bookmaker_points
        UNION ALL SELECT 'market', * FROM market_points
    ) USING (team_key)
    WHERE snapshot_ts BETWEEN published_at - INTERVAL 24 HOUR AND published_at + INTERVAL 48 HOUR
),
moves AS (
    SELECT *, snapshot_ts > published_at AND abs(price - baseline) - abs(baseline) / 10 > 1e-9
        AS moved
    FROM nearby
    WHERE baseline IS NOT NULL
),
reactions AS (
    SELECT article_id, competition, team_key,
        min(snapshot_ts) FILTER (moved AND source = 'bookmaker') AS bookmaker_moved_at,
        min(snapshot_ts) FILTER (moved AND source = 'market') AS market_moved_at
    FROM moves
    GROUP BY ALL
    HAVING count(DISTINCT source) = 2
)
SELECT *,
    CASE
        WHEN bookmaker_moved_at IS NULL AND market_moved_at IS NULL THEN 'none'
        WHEN abs(epoch_us(bookmaker_moved_at) - epoch_us(market_moved_at)) <= 3600e6 THEN 'together'
        WHEN market_moved_at IS NULL OR bookmaker_moved_at < market_moved_at THEN 'bookmaker'
        ELSE 'market'
    END AS first_mover
FROM reactions
