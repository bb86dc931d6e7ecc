-- The registry with each created test key written on the first row of its process path.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fetch_id, fetched_at, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
tests AS (SELECT issue_key, fields->>'$.customfield_17291' AS location FROM cur WHERE fields->>'$.issuetype.name' = 'Test'),
pairs AS (
    SELECT r.path, min(t.issue_key) AS new_key
    FROM process_registry r JOIN tests t
        ON ends_with(t.location, '/' || regexp_replace(r.filename, '\.xls$', ''))
    WHERE r.path IS NOT NULL
    GROUP BY r.path
),
firstrow AS (SELECT path, min(seq) AS first_seq FROM process_registry WHERE path IS NOT NULL GROUP BY path)
SELECT r.seq, r.url, r.filename,
    CASE WHEN r.seq = f.first_seq AND p.new_key IS NOT NULL AND (r.issue_key IS NULL OR r.issue_key = '')
         THEN p.new_key ELSE r.issue_key END AS issue_key,
    r.path, r.tree
FROM process_registry r
LEFT JOIN firstrow f ON f.path = r.path
LEFT JOIN pairs p ON p.path = r.path
