WITH linked AS (
    SELECT 'split_events' AS table_name, 1 AS depth, row_id, NULL AS parent_id FROM split_events
    UNION ALL SELECT 'split_bookmakers', 2, row_id, parent_id FROM split_bookmakers
    UNION ALL SELECT 'split_markets', 3, row_id, parent_id FROM split_markets
    UNION ALL SELECT 'split_outcomes', 4, row_id, parent_id FROM split_outcomes
)
SELECT table_name, row_id, 'orphan' AS problem
FROM linked child
ANTI JOIN linked parent ON parent.depth = child.depth - 1 AND parent.row_id = child.parent_id
WHERE depth > 1
UNION ALL
SELECT table_name, row_id, 'childless'
FROM linked parent
ANTI JOIN linked child ON parent.depth = child.depth - 1 AND parent.row_id = child.parent_id
WHERE depth < 4
