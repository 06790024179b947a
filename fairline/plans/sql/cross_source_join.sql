-- uses: bookmaker_daily, market_daily
SELECT book.*, market.polymarket_prob
FROM bookmaker_daily book
JOIN market_daily market USING (snapshot_date)
WHERE lower(trim(book.team, ' ' || chr(160))) = lower(trim(market.team, ' ' || chr(160)))
