-- Every valid trade, once.
-- uses: tick_ingest_stream
SELECT * FROM tick_ingest_stream WHERE status = 'accepted'
