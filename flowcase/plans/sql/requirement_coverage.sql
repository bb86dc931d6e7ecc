-- Requirements and stories with their linked tests by outcome and the open bugs within two links.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fields, fields->>'$.issuetype.name' AS kind, fields->>'$.status.name' AS status FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
held AS (
    SELECT issue_key AS a, unnest(flatten(list_transform(coalesce(json_extract(fields, '$.issuelinks[*]'), []::JSON[]),
        lambda x: [x->>'$.inwardIssue.key', x->>'$.outwardIssue.key']))) AS b FROM cur
),
links AS (SELECT a, b FROM held WHERE b IS NOT NULL AND a <> b UNION SELECT b, a FROM held WHERE b IS NOT NULL AND a <> b),
tests AS (
    SELECT issue_key, coalesce(CASE TRY_CAST(fields->>'$.customfield_17290.statuses[0].statusResults[0].latest' AS INTEGER)
        WHEN 0 THEN 'PASS' WHEN 2 THEN 'EXECUTING' WHEN 3 THEN 'FAIL' WHEN 1000 THEN 'BLOCKED' END, status) AS outcome
    FROM cur WHERE kind = 'Test'
),
bugs AS (SELECT issue_key FROM cur WHERE kind = 'Bug' AND NOT coalesce(status IN ('Done', 'Closed', 'Resolved'), false)),
near AS (
    SELECT l.a, l.b FROM links l
    UNION SELECT l.a, m.b FROM links l JOIN tests t ON t.issue_key = l.b JOIN links m ON m.a = l.b
)
SELECT c.issue_key, c.fields->>'$.summary' AS summary, count(t.issue_key) AS tests,
    count(*) FILTER (WHERE t.outcome = 'PASS') AS passed, count(*) FILTER (WHERE t.outcome = 'FAIL') AS failed,
    count(*) FILTER (WHERE t.outcome = 'BLOCKED') AS blocked, count(*) FILTER (WHERE t.outcome = 'EXECUTING') AS executing,
    count(t.issue_key) FILTER (WHERE coalesce(t.outcome, '') NOT IN ('PASS', 'FAIL', 'BLOCKED', 'EXECUTING')) AS other,
    (SELECT count(DISTINCT n.b) FROM near n JOIN bugs b ON b.issue_key = n.b WHERE n.a = c.issue_key) AS open_bugs
FROM cur c LEFT JOIN links l ON l.a = c.issue_key LEFT JOIN tests t ON t.issue_key = l.b
WHERE c.kind IN ('Requirement', 'Story')
GROUP BY c.issue_key, c.fields
