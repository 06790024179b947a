-- uses: usable_markets
SELECT snapshot_ts, question, slug, end_date, volume_num, 'Yes' AS outcome_yes_label, yes_price,
    no_price,
    regexp_extract_all(question, 'Will (.+) win the 2026 FIFA World Cup', 1)[1] AS world_cup_team
FROM usable_markets
