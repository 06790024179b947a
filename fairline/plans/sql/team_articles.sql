-- Each dated article about a team, once.
SELECT DISTINCT article_id, lower(trim(team, ' ' || chr(160))) AS team_key, published_at,
    event_label
FROM news_articles
WHERE team IS NOT NULL AND published_at IS NOT NULL
