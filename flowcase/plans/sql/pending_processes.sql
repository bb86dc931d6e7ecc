-- Processes still needing a test case: no issue key on their first registry row.
WITH p AS (SELECT DISTINCT process_id FROM sheet_cells),
f AS (
    SELECT path, issue_key FROM (
        SELECT path, issue_key, row_number() OVER (PARTITION BY path ORDER BY seq) AS rn
        FROM process_registry WHERE path IS NOT NULL
    ) WHERE rn = 1
)
SELECT p.process_id, f.path IS NOT NULL AS has_registry_row
FROM p LEFT JOIN f ON f.path = p.process_id
WHERE f.issue_key IS NULL OR f.issue_key = ''
