-- Test-repository folder of each process: root, registry tree of its file name, file stem.
WITH p AS (
    SELECT DISTINCT process_id, regexp_extract(process_id, '([^/\\]*)$', 1) AS filename FROM sheet_cells
),
t AS (
    SELECT filename, tree FROM (
        SELECT filename, tree, row_number() OVER (PARTITION BY filename ORDER BY seq) AS rn
        FROM process_registry WHERE filename IS NOT NULL
    ) WHERE rn = 1
)
SELECT p.process_id, regexp_replace(p.filename, '\.[^.]*$', '') AS stem,
    CASE WHEN t.filename IS NOT NULL THEN '/Tests/' || t.tree || '/' || regexp_replace(p.filename, '\.[^.]*$', '') END AS location
FROM p LEFT JOIN t ON t.filename = p.filename
