-- Current tests by outcome with their first step and linked bugs in link slots 1 to 10.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fetch_id, fetched_at, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
t AS (SELECT issue_key, fields, CASE WHEN fields->>'$.issuetype.name' = 'Test' THEN coalesce(
            CASE TRY_CAST(fields->>'$.customfield_17290.statuses[0].statusResults[0].latest' AS INTEGER)
                WHEN 0 THEN 'PASS' WHEN 2 THEN 'EXECUTING' WHEN 3 THEN 'FAIL' WHEN 1000 THEN 'BLOCKED' END,
            fields->>'$.status.name')
         ELSE fields->>'$.status.name' END AS outcome FROM cur WHERE fields->>'$.issuetype.name' = 'Test'),
kept AS (SELECT * FROM t WHERE outcome IN ('BLOCKED', 'PASS', 'EXECUTING', 'FAIL')),
lk AS (SELECT issue_key, list_filter(flatten(list_transform(coalesce(json_extract(fields, '$.issuelinks[*]'), []::JSON[]),
            lambda x: [x->>'$.inwardIssue.key', x->>'$.outwardIssue.key'])), lambda k: k IS NOT NULL) AS keys FROM kept),
sl AS (SELECT issue_key, unnest(keys) AS linked_key, generate_subscripts(keys, 1) AS pos FROM lk),
s AS (
    SELECT sl.issue_key, sl.pos, c.fields->>'$.summary' AS bug_summary,
        'https://tracker.portal.example/browse/' || sl.linked_key AS bug_url
    FROM sl JOIN cur c ON c.issue_key = sl.linked_key
    WHERE sl.pos <= 10 AND c.fields->>'$.issuetype.name' = 'Bug'
),
b AS (SELECT s.issue_key,
    max(CASE WHEN s.pos = 1 THEN s.bug_summary END) AS bug_1_summary,
    max(CASE WHEN s.pos = 1 THEN s.bug_url END) AS bug_1_url,
    max(CASE WHEN s.pos = 2 THEN s.bug_summary END) AS bug_2_summary,
    max(CASE WHEN s.pos = 2 THEN s.bug_url END) AS bug_2_url,
    max(CASE WHEN s.pos = 3 THEN s.bug_summary END) AS bug_3_summary,
    max(CASE WHEN s.pos = 3 THEN s.bug_url END) AS bug_3_url,
    max(CASE WHEN s.pos = 4 THEN s.bug_summary END) AS bug_4_summary,
    max(CASE WHEN s.pos = 4 THEN s.bug_url END) AS bug_4_url,
    max(CASE WHEN s.pos = 5 THEN s.bug_summary END) AS bug_5_summary,
    max(CASE WHEN s.pos = 5 THEN s.bug_url END) AS bug_5_url,
    max(CASE WHEN s.pos = 6 THEN s.bug_summary END) AS bug_6_summary,
    max(CASE WHEN s.pos = 6 THEN s.bug_url END) AS bug_6_url,
    max(CASE WHEN s.pos = 7 THEN s.bug_summary END) AS bug_7_summary,
    max(CASE WHEN s.pos = 7 THEN s.bug_url END) AS bug_7_url,
    max(CASE WHEN s.pos = 8 THEN s.bug_summary END) AS bug_8_summary,
    max(CASE WHEN s.pos = 8 THEN s.bug_url END) AS bug_8_url,
    max(CASE WHEN s.pos = 9 THEN s.bug_summary END) AS bug_9_summary,
    max(CASE WHEN s.pos = 9 THEN s.bug_url END) AS bug_9_url,
    max(CASE WHEN s.pos = 10 THEN s.bug_summary END) AS bug_10_summary,
    max(CASE WHEN s.pos = 10 THEN s.bug_url END) AS bug_10_url FROM s GROUP BY s.issue_key)
SELECT k.issue_key, k.fields->>'$.summary' AS summary, k.fields->>'$.reporter.displayName' AS reporter,
    k.fields->>'$.issuetype.name' AS issuetype, k.outcome AS status, k.fields->>'$.assignee.displayName' AS assignee,
    k.fields->>'$.priority.name' AS priority,
    k.fields->>'$.customfield_17284.steps[0].step' AS step,
    k.fields->>'$.customfield_17284.steps[0].result' AS result,
    k.fields->>'$.customfield_17284.steps[0].data' AS data, b.bug_1_summary, b.bug_1_url, b.bug_2_summary, b.bug_2_url, b.bug_3_summary, b.bug_3_url, b.bug_4_summary, b.bug_4_url, b.bug_5_summary, b.bug_5_url, b.bug_6_summary, b.bug_6_url, b.bug_7_summary, b.bug_7_url, b.bug_8_summary, b.bug_8_url, b.bug_9_summary, b.bug_9_url, b.bug_10_summary, b.bug_10_url
FROM kept k LEFT JOIN b ON b.issue_key = k.issue_key
