-- uses: flatten_odds
SELECT *, 1 / decimal_odds AS implied_probability FROM flatten_odds WHERE decimal_odds > 1
