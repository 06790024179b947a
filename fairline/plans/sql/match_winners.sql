-- The matches finally ruled home, draw or away.
SELECT *
FROM match_results
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY settled_at DESC, winner) = 1
    AND winner IN ('home', 'draw', 'away')
