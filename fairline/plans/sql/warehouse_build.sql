-- uses: quality_report
WITH steps AS (
    SELECT model, check_name AS step, if(passed, 'pass', 'fail') AS status, failures AS row_count
    FROM quality_report
    UNION ALL SELECT 'silver_odds', 'build', 'success', count(*) FROM silver_odds
    UNION ALL SELECT 'silver_markets', 'build', 'success', count(*) FROM silver_markets
    UNION ALL SELECT 'divergence_mart', 'build', 'success', count(*) FROM divergence_mart
),
gated AS (
    SELECT *, model = 'divergence_mart'
        AND bool_or(status = 'fail' AND model != 'divergence_mart') OVER () AS skipped
    FROM steps
)
SELECT model, step, if(skipped, 'skipped', status) AS status,
    if(skipped, NULL, row_count) AS row_count
FROM gated
