-- Per release of current tests: counts by outcome and distinct open bugs linked to them.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fetch_id, fetched_at, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
t AS (
    SELECT issue_key, fields,
        CASE WHEN o IN ('PASS', 'FAIL', 'BLOCKED', 'EXECUTING') THEN o ELSE 'OTHER' END AS outcome
    FROM (SELECT issue_key, fields, CASE WHEN fields->>'$.issuetype.name' = 'Test' THEN coalesce(
            CASE TRY_CAST(fields->>'$.customfield_17290.statuses[0].statusResults[0].latest' AS INTEGER)
                WHEN 0 THEN 'PASS' WHEN 2 THEN 'EXECUTING' WHEN 3 THEN 'FAIL' WHEN 1000 THEN 'BLOCKED' END,
            fields->>'$.status.name')
         ELSE fields->>'$.status.name' END AS o FROM cur WHERE fields->>'$.issuetype.name' = 'Test')
),
tr AS (
    SELECT DISTINCT issue_key, outcome, fields,
        unnest(list_filter(json_extract_string(fields, '$.fixVersions[*].name'), lambda x: x IS NOT NULL)) AS release
    FROM t
),
counts AS (
    SELECT release, count(*) AS tests,
        count(*) FILTER (WHERE outcome = 'PASS') AS pass, count(*) FILTER (WHERE outcome = 'FAIL') AS fail,
        count(*) FILTER (WHERE outcome = 'BLOCKED') AS blocked, count(*) FILTER (WHERE outcome = 'EXECUTING') AS executing,
        count(*) FILTER (WHERE outcome = 'OTHER') AS other
    FROM tr GROUP BY release
),
open_bugs AS (
    SELECT issue_key FROM cur
    WHERE fields->>'$.issuetype.name' = 'Bug'
      AND NOT coalesce(fields->>'$.status.name' IN ('Done', 'Closed', 'Resolved'), false)
),
lb AS (SELECT tr.release, unnest(list_filter(flatten(list_transform(coalesce(json_extract(fields, '$.issuelinks[*]'), []::JSON[]),
            lambda x: [x->>'$.inwardIssue.key', x->>'$.outwardIssue.key'])), lambda k: k IS NOT NULL)) AS bug_key FROM tr),
ob AS (SELECT release, count(DISTINCT bug_key) AS open_bugs FROM lb WHERE bug_key IN (SELECT issue_key FROM open_bugs) GROUP BY release)
SELECT c.release, c.tests, c.pass, c.fail, c.blocked, c.executing, c.other, coalesce(ob.open_bugs, 0) AS open_bugs
FROM counts c LEFT JOIN ob ON ob.release = c.release
