SELECT market_id, min(snapshot_ts) OVER (PARTITION BY market_id) AS first_seen,
    snapshot_ts AS last_seen, volume_num, question, outcome_prices, closed
FROM prediction_markets
QUALIFY 1 = row_number() OVER (
    PARTITION BY market_id
    ORDER BY snapshot_ts DESC, loaded_at DESC, volume_num DESC, question DESC,
        outcome_prices DESC, closed DESC
)
