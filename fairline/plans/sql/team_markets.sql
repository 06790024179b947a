-- uses: silver_markets
SELECT snapshot_ts, world_cup_team AS team, yes_price FROM silver_markets WHERE team IS NOT NULL
