-- The bronze markets that silver keeps.
-- uses: screened_markets
SELECT * EXCLUDE (reason) FROM screened_markets WHERE reason IS NULL
