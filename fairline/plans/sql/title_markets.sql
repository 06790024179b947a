-- The usable markets that ask whether a team wins a competition.
-- uses: usable_markets
SELECT *, regexp_extract(question, '^Will (.+) win the (.+)[?]$', 2) AS competition,
    lower(trim(regexp_extract(question, '^Will (.+) win the (.+)[?]$', 1), ' ' || chr(160)))
        AS team_key
FROM usable_markets
WHERE regexp_full_match(question, 'Will (.+) win the (.+)[?]')
