-- Open issues that block an open issue of a release over any chain of open issues, at their least distance.
WITH RECURSIVE v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1 AND NOT coalesce(fields->>'$.status.name' IN ('Done', 'Closed', 'Resolved'), false)
),
entries AS (SELECT issue_key, unnest(json_extract(fields, '$.issuelinks[*]')) AS e FROM cur),
pairs AS (
    SELECT e->>'$.inwardIssue.key' AS blocker, issue_key AS blocked FROM entries WHERE e->>'$.type.name' = 'Blocks'
    UNION SELECT issue_key, e->>'$.outwardIssue.key' FROM entries WHERE e->>'$.type.name' = 'Blocks'
),
links AS (SELECT * FROM pairs WHERE blocker IN (SELECT issue_key FROM cur) AND blocked IN (SELECT issue_key FROM cur)),
planned AS (SELECT DISTINCT issue_key, unnest(json_extract_string(fields, '$.fixVersions[*].name')) AS release FROM cur),
chains AS (
    SELECT release, blocker AS issue_key, 1 AS distance FROM planned JOIN links ON blocked = issue_key WHERE release IS NOT NULL
    UNION SELECT c.release, l.blocker, c.distance + 1 FROM chains c JOIN links l ON l.blocked = c.issue_key WHERE c.distance < 40
)
SELECT h.release, h.issue_key, any_value(c.fields->>'$.summary') AS summary, min(h.distance) AS distance,
    h.issue_key NOT IN (SELECT blocked FROM links) AS startable
FROM chains h JOIN cur c ON c.issue_key = h.issue_key GROUP BY h.release, h.issue_key
