-- Description of each process: its first registry URL with spaces escaped, or a fallback text.
WITH p AS (SELECT DISTINCT process_id FROM sheet_cells),
u AS (
    SELECT path, url FROM (
        SELECT path, url, row_number() OVER (PARTITION BY path ORDER BY seq) AS rn
        FROM process_registry WHERE path IS NOT NULL
    ) WHERE rn = 1
)
SELECT p.process_id,
    CASE WHEN u.path IS NOT NULL THEN replace(u.url, ' ', '%20') ELSE 'could not retrieve url' END AS description
FROM p LEFT JOIN u ON u.path = p.process_id
