-- uses: silver_markets
SELECT snapshot_ts, question, slug, yes_price, no_price
FROM silver_markets
WHERE NOT (yes_price BETWEEN 0 AND 1 AND yes_price + no_price BETWEEN 0.95e0 AND 1.05e0)
